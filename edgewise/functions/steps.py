"""Tables that an iterative job writes between its rounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from edgewise.session import new_work_dir


class Steps:
    """The intermediate tables of one run, kept below the shared work folder.

    A table is written once and read back, which keeps plans short and limits
    what a lost executor costs to the step it was working on.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.path = new_work_dir(spark, purpose)
        self.n_saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        """``df``, written and read back."""
        self.n_saved += 1
        path = f"{self.path}/{self.n_saved}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_and_measure(self, df: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
        """:meth:`save`, with aggregates of the rows taken while they are written."""
        seen = Observation()
        saved = self.save(df.observe(seen, *(c.alias(name) for name, c in measures.items())))
        return saved, dict(seen.get)
