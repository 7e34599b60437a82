"""Whole jobs and per-table entry points ``job(spark, data_dir)``."""
