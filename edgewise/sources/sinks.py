"""Writers for job results.

Results are saved as text, one line per row, replacing earlier output at the
same path.  Scalar columns are written as plain values separated by tabs;
arrays and structs as JSON.  Writes run on the executors, and Spark's output
committer makes a failed write leave no partial result behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from edgewise.session import log


def _render(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return F.to_json(F.col(name))
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def as_text_lines(df: DataFrame) -> DataFrame:
    """One ``value`` string per row: tab-separated columns, nested as JSON."""
    return df.select(F.concat_ws("\t", *[_render(df, c) for c in df.columns])
                     .alias("value"))


def write_result(df: DataFrame, path: str, format: str = "text",
                 sort_by: list[Column] | None = None) -> int:
    """Save ``df`` under ``path``, replacing earlier output; return its rows.

    ``format`` is ``"text"`` (see module docstring) or ``"parquet"`` for a
    typed copy.  ``sort_by`` range-partitions and sorts the output, so the
    part files read in order.  The row count is observed during the write
    itself, without a second pass.
    """
    seen = Observation()
    out = df.orderBy(*sort_by) if sort_by is not None else df
    # Observed above the sort: range partitioning samples the sort's input
    # in a job of its own, which must not count towards the rows written.
    out = out.observe(seen, F.count(F.lit(1)).alias("n_rows"))
    if format == "text":
        as_text_lines(out).write.mode("overwrite").text(path)
    elif format == "parquet":
        out.write.mode("overwrite").parquet(path)
    else:
        raise ValueError("format must be 'text' or 'parquet'")
    n_rows = int(seen.get["n_rows"])
    log.info("wrote %d rows to %s", n_rows, path)
    return n_rows


def write_edge_list(edges: DataFrame, path: str) -> int:
    """Save edges as ``src<TAB>dst`` lines, the format the reader accepts.

    One line per edge row, so parallel edges repeat; ids are plain decimals.
    Returns the number of lines written.
    """
    seen = Observation()
    lines = (edges.observe(seen, F.count(F.lit(1)).alias("n_rows"))
             .select(F.concat_ws("\t", F.col("src").cast("string"),
                                 F.col("dst").cast("string")).alias("value")))
    lines.write.mode("overwrite").text(path)
    n_rows = int(seen.get["n_rows"])
    log.info("wrote %d edge lines to %s", n_rows, path)
    return n_rows
