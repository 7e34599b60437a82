"""edgewise: batch and streaming analytics over directed follow graphs on Spark.

A graph is any DataFrame with two 64-bit id columns, ``src`` and ``dst``; each
row is one edge, so parallel edges and self-loops are kept unless an operator
says otherwise.  Every operator returns a lazy DataFrame built from Spark's own
joins, aggregates and windows.

Subpackages:

* ``sources``   -- cleaning the follow feed, parsing edge-list text, writers.
* ``operators`` -- adjacency, neighbourhoods, PageRank, friends, triangles,
  summaries and approximate statistics.
* ``functions`` -- reusable column expressions and distributed helpers.
* ``plans``     -- whole jobs (load, compute, save, report) and per-table
  entry points of the form ``job(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
