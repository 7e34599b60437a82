"""Edge-list text: one ``FromId<TAB>ToId`` line per edge, ``#`` comments.

A line is a *comment* if its first character is ``#`` and *blank* if it is
empty or only white space (so a CRLF line ending is harmless).  Any other line
is split on tabs; it is a good *edge* line when it has at least two fields and
each of the first two, with surrounding white space removed, is an optional
sign and decimal digits that fit a signed 64-bit integer.  Later fields are
ignored.  Everything else is *bad*: space-separated ids, a lone id, letters,
decimals, numbers beyond 64 bits, or a comment after leading spaces.

The classification is a handful of JVM-side string expressions, so a load is
one narrow pass over the lines with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from edgewise.session import log, new_work_dir

# White space as Java's \s defines it: space, tab, LF, VT, FF, CR.
WHITE_SPACE = " \t\n\x0b\x0c\r"
SIGNED_DIGITS = r"^[+-]?[0-9]+$"

COMMENT, BLANK, EDGE, BAD = "comment", "blank", "edge", "bad"


def _id_field(fields: Column, index: int) -> Column:
    return F.btrim(F.get(fields, index), F.lit(WHITE_SPACE))


def classify_edge_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``kind`` (comment, blank, edge or bad) and the parsed ``src, dst``.

    ``src`` and ``dst`` are set on edge lines only.  All input columns are
    kept, so file names and line numbers travel with each line.
    """
    line = F.col(line_col)

    def ids(fields: Column) -> Column:
        return F.struct(*(
            F.when(field.rlike(SIGNED_DIGITS), field.try_cast("bigint")).alias(name)
            for name, field in (("src", _id_field(fields, 0)), ("dst", _id_field(fields, 1)))))

    # Exploding an array of one keeps Spark from copying the parsing into every later use.
    parsed = lines.select("*", F.explode(F.transform(F.array(F.split(line, "\t", 3)), ids))
                          .alias("_ids"))
    both = F.col("_ids.src").isNotNull() & F.col("_ids.dst").isNotNull()
    kind = (F.when(line.startswith("#"), F.lit(COMMENT))
            .when(F.btrim(line, F.lit(WHITE_SPACE)) == "", F.lit(BLANK))
            .when(both, F.lit(EDGE)).otherwise(F.lit(BAD)))
    return (parsed.withColumn("kind", kind)
            .withColumn("src", F.when(F.col("kind") == EDGE, F.col("_ids.src")))
            .withColumn("dst", F.when(F.col("kind") == EDGE, F.col("_ids.dst")))
            .drop("_ids"))


def parse_edge_lines(lines: DataFrame, line_col: str = "line",
                     on_error: str = "drop") -> DataFrame:
    """Edge rows ``src, dst`` from a DataFrame of edge-list lines.

    ``on_error="drop"`` skips bad lines.  ``on_error="fail"`` makes the job
    that consumes the result fail at the first bad line it meets, with an
    error naming the line (and its ``file_name``/``line_no`` when the input
    has them); the check is part of the same pass, not an extra scan.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    typed = classify_edge_lines(lines, line_col)
    keep = F.col("kind") == EDGE
    if on_error == "fail":
        where = [F.lit("bad edge-list line")]
        if "file_name" in lines.columns:
            where += [F.lit(" in "), F.col("file_name")]
        if "line_no" in lines.columns:
            where += [F.lit(" at line "), F.col("line_no").cast("string")]
        message = F.concat(*where, F.lit(": "),
                           F.substring(F.col(line_col), 1, 200))
        keep = F.when(F.col("kind") == BAD, F.raise_error(message)).otherwise(keep)
    return typed.where(keep).select("src", "dst")


def fail_on_bad_line(lines: DataFrame, line_col: str = "line") -> None:
    """Raise the error of :func:`parse_edge_lines` at once if any line is bad.

    For loads that must return all rows or none, also to a caller who reads
    only a few of them.
    """
    parse_edge_lines(quarantine_lines(lines, line_col).limit(1), line_col, "fail").collect()


def quarantine_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The bad lines, exactly as stored, with all their other columns."""
    return (classify_edge_lines(lines, line_col)
            .where(F.col("kind") == BAD)
            .select(*lines.columns))


def edge_file_report(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per file: line counts by kind and the number of self-loop edges."""
    kind = F.col("kind")
    return (classify_edge_lines(lines, line_col)
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(kind == COMMENT).alias("n_comment"),
                 F.count_if(kind == BLANK).alias("n_blank"),
                 F.count_if(kind == EDGE).alias("n_edges"),
                 F.count_if(kind == BAD).alias("n_bad"),
                 F.count_if((kind == EDGE) & (F.col("src") == F.col("dst")))
                 .alias("n_self_loops")))


def load_with_quarantine(lines: DataFrame, quarantine_path: str,
                         line_col: str = "line") -> tuple[DataFrame, dict]:
    """Divert bad lines to ``quarantine_path`` and return the edges.

    The lines are parsed once: edges and bad lines go to a work folder, from
    which the quarantine is written and the edges are read, and every kind of
    line is counted on the way.  Returns the edges and the counts.
    """
    spark = lines.sparkSession
    seen = Observation()
    kind = F.col("kind")
    path = new_work_dir(spark, "edge-lines")
    (classify_edge_lines(lines, line_col).observe(
        seen,
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kind == EDGE).alias("n_edges"),
        F.count_if(kind == BAD).alias("n_bad"))
     .where(kind.isin(EDGE, BAD))
     .withColumn(line_col, F.when(kind == BAD, F.col(line_col)))
     .write.parquet(path))
    counts = dict(seen.get)
    parsed = spark.read.parquet(path)
    (parsed.where(kind == BAD).select(*lines.columns)
     .write.mode("overwrite").parquet(quarantine_path))
    log.info("edge list: %d lines, %d edges, %d bad lines quarantined to %s",
             counts["n_lines"], counts["n_edges"], counts["n_bad"],
             quarantine_path)
    return parsed.where(kind == EDGE).select("src", "dst"), counts


# Definitional SQL (DuckDB) for the line rules, over a ``trust_lines`` view.
_WS = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _sql_id(field: str) -> str:
    trimmed = f"trim({field}, {_WS})"
    return (f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({trimmed} AS BIGINT) END")


EDGE_LINES_CTE = f"""
WITH split_lines AS (
  SELECT file_name, line_no, line, string_split(line, chr(9)) AS f FROM trust_lines),
typed_lines AS (
  SELECT file_name, line_no, line,
         CASE WHEN len(f) >= 2 THEN {_sql_id('f[1]')} END AS src,
         CASE WHEN len(f) >= 2 THEN {_sql_id('f[2]')} END AS dst,
         starts_with(line, '#') AS is_comment,
         trim(line, {_WS}) = '' AS is_blank
  FROM split_lines),
classified AS (
  SELECT file_name, line_no, line,
         CASE WHEN is_comment THEN 'comment' WHEN is_blank THEN 'blank'
              WHEN src IS NOT NULL AND dst IS NOT NULL THEN 'edge' ELSE 'bad' END AS kind,
         src, dst
  FROM typed_lines),
edges AS (SELECT src, dst FROM classified WHERE kind = 'edge')
"""


def with_trust_edges_cte(body: str) -> str:
    """Prefix a query over ``edges(src, dst)`` with the parsed edge-list lines."""
    return EDGE_LINES_CTE + body


LOAD_EDGE_LIST_SQL = with_trust_edges_cte("SELECT src, dst FROM edges")
QUARANTINE_EDGE_LINES_SQL = with_trust_edges_cte(
    "SELECT file_name, line_no, line FROM classified WHERE kind = 'bad'")
EDGE_FILE_REPORT_SQL = with_trust_edges_cte("""
SELECT file_name, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE kind = 'comment')::BIGINT AS n_comment,
       count(*) FILTER (WHERE kind = 'blank')::BIGINT AS n_blank,
       count(*) FILTER (WHERE kind = 'edge')::BIGINT AS n_edges,
       count(*) FILTER (WHERE kind = 'bad')::BIGINT AS n_bad,
       count(*) FILTER (WHERE kind = 'edge' AND src = dst)::BIGINT AS n_self_loops
FROM classified GROUP BY file_name
""")
LOAD_FILES_SQL = with_trust_edges_cte("""
SELECT file_name, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE kind = 'bad')::BIGINT AS n_bad,
       min(line_no) FILTER (WHERE kind = 'bad') AS first_bad_line,
       max(line_no) FILTER (WHERE kind = 'bad') AS last_bad_line,
       CASE WHEN bool_or(kind = 'bad') THEN 0
            ELSE count(*) FILTER (WHERE kind = 'edge') END::BIGINT AS n_edges
FROM classified GROUP BY file_name
""")
