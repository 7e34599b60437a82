"""Submitted command lines for the graph jobs: validation and job plans.

A request is a string of arguments separated by white space.  Tokens are read
left to right: ``--debug``, ``--outputs`` and ``--triangles`` are flags;
``--local``, ``--partitions``, ``--trasform``, ``--dpr``, ``--friends-rec``
and ``--input`` take the next token as their value, whatever it is.  A later
occurrence replaces an earlier one.  Any other token, or a value-taking
option with no token after it, is an unknown option.

The token walk is a SQL ``aggregate`` (a left fold) over the split tokens, so
validating millions of requests is one narrow JVM-side pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLAGS = ("--debug", "--outputs", "--triangles")
VALUE_OPTIONS = ("--local", "--partitions", "--trasform", "--dpr", "--friends-rec", "--input")

# Checks in order; the first failure is the request's error.  Bounds are
# inclusive; None means unbounded.
INT_CHECKS = (
    ("--local", "bad_local", 1, None),
    ("--partitions", "bad_partitions", 0, 2147483646),
    ("--trasform", "bad_trasform", 0, 2),
    ("--dpr", "bad_dpr", 1, 20),
    ("--friends-rec", "bad_friends_rec", 0, 50),
)
DEFAULT_JOBS = (("adjacency_both", None), ("pagerank", 8), ("recommendations", 0),
                ("triangles", None))
TRANSFORM_JOBS = ("adjacency_in", "adjacency_out", "adjacency_both")


def _field(option: str) -> str:
    return option.lstrip("-").replace("-", "_")


_FIELDS = [_field(o) for o in FLAGS + VALUE_OPTIONS]


def _fold_sql() -> str:
    """The SQL fold that turns a token array into the parsed options."""
    def keep(name: str) -> str:
        return f"acc.{name}"

    init = ", ".join(
        ["'pending', CAST(NULL AS STRING)", "'unknown', false"]
        + [f"'{_field(o)}', false" for o in FLAGS]
        + [f"'{_field(o)}', CAST(NULL AS STRING)" for o in VALUE_OPTIONS])
    parts = ["'pending', CASE WHEN acc.pending IS NOT NULL THEN NULL "
             f"WHEN t IN ({', '.join(repr(o) for o in VALUE_OPTIONS)}) THEN t END",
             "'unknown', acc.unknown OR (acc.pending IS NULL AND t NOT IN ("
             + ", ".join(repr(o) for o in FLAGS + VALUE_OPTIONS) + "))"]
    for o in FLAGS:
        parts.append(f"'{_field(o)}', {keep(_field(o))} OR (acc.pending IS NULL AND t = '{o}')")
    for o in VALUE_OPTIONS:
        parts.append(f"'{_field(o)}', CASE WHEN acc.pending = '{o}' THEN t "
                     f"ELSE {keep(_field(o))} END")
    step = "named_struct(" + ", ".join(parts) + ")"
    return (f"aggregate(tokens, named_struct({init}), (acc, t) -> {step})")


def parse_requests(requests: DataFrame, args_col: str = "args") -> DataFrame:
    """Add ``opts``: the parsed options of each request, as a struct.

    ``opts.unknown`` is true when any token is unknown or a value-taking
    option is the last token.  Values are kept as typed.
    """
    tokens = F.filter(F.split(F.trim(F.col(args_col)), r"\s+"), lambda t: t != "")
    parsed = (requests.withColumn("tokens", tokens)
              .withColumn("opts", F.expr(_fold_sql())).drop("tokens"))
    return parsed.withColumn(
        "opts", F.col("opts").withField(
            "unknown", F.col("opts.unknown") | F.col("opts.pending").isNotNull()))


def _as_int(value: Column) -> Column:
    """A 32-bit integer from an optional sign and digits, else null."""
    return F.when(value.rlike(r"^[+-]?[0-9]+$"), value.try_cast("int"))


def _error() -> Column:
    opts = F.col("opts")
    error = F.when(opts["unknown"], F.lit("unknown_option")) \
        .when(opts["input"].isNull(), F.lit("missing_input"))
    for option, code, low, high in INT_CHECKS:
        raw = opts[_field(option)]
        n = _as_int(raw)
        ok = n.isNotNull()
        if low is not None:
            ok = ok & (n >= low)
        if high is not None:
            ok = ok & (n <= high)
        error = error.when(raw.isNotNull() & ~F.coalesce(ok, F.lit(False)), F.lit(code))
    return error


def validate_requests(requests: DataFrame) -> DataFrame:
    """``request_id, valid, error``: the first failed check, null when valid."""
    checked = parse_requests(requests).withColumn("error", _error())
    return checked.select("request_id", F.col("error").isNull().alias("valid"), "error")


def plan_requests(requests: DataFrame) -> DataFrame:
    """``request_id, job, param, input_path, save_outputs`` per launched job.

    Only valid requests appear.  Without any job option a request runs the
    four default jobs; otherwise one row per job option given.
    """
    parsed = parse_requests(requests).withColumn("error", _error()).where(
        F.col("error").isNull())
    opts = F.col("opts")
    job = F.struct

    def entry(name: Column, param: Column) -> Column:
        return job(name.alias("job"), param.cast("int").alias("param"))

    trasform = _as_int(opts["trasform"])
    chosen = F.filter(F.array(
        F.when(opts["trasform"].isNotNull(),
               entry(F.element_at(F.array(*[F.lit(j) for j in TRANSFORM_JOBS]), trasform + 1),
                     F.lit(None))),
        F.when(opts["dpr"].isNotNull(), entry(F.lit("pagerank"), _as_int(opts["dpr"]))),
        F.when(opts["friends_rec"].isNotNull(),
               entry(F.lit("recommendations"), _as_int(opts["friends_rec"]))),
        F.when(opts["triangles"], entry(F.lit("triangles"), F.lit(None)))),
        lambda x: x.isNotNull())
    defaults = F.array(*[entry(F.lit(n), F.lit(p)) for n, p in DEFAULT_JOBS])
    launched = F.when(F.size(chosen) > 0, chosen).otherwise(defaults)
    return (parsed.select("request_id", F.explode(launched).alias("j"),
                          opts["input"].alias("input_path"),
                          opts["outputs"].alias("save_outputs"))
            .select("request_id", "j.job", "j.param", "input_path", "save_outputs"))


# Definitional SQL (DuckDB): the same token walk as a recursive query.
_OPTS = ("'--debug', '--outputs', '--triangles', '--local', '--partitions', '--trasform', "
         "'--dpr', '--friends-rec', '--input'")
_VALUE_OPTS = "'--local', '--partitions', '--trasform', '--dpr', '--friends-rec', '--input'"


def _sql_int_ok(col: str, low: int | None, high: int | None) -> str:
    cond = f"regexp_full_match({col}, '[+-]?[0-9]+') AND TRY_CAST({col} AS INTEGER) IS NOT NULL"
    if low is not None:
        cond += f" AND TRY_CAST({col} AS INTEGER) >= {low}"
    if high is not None:
        cond += f" AND TRY_CAST({col} AS INTEGER) <= {high}"
    return f"coalesce({cond}, false)"


_WALK_CTE = f"""
WITH RECURSIVE toks AS (
  SELECT request_id, list_filter(string_split_regex(trim(args), '\\s+'), lambda x: x <> '') AS t
  FROM run_requests),
walk AS (
  SELECT request_id, 0 AS i, NULL::VARCHAR AS pending, false AS unknown,
         false AS o_debug, false AS o_outputs, false AS o_triangles,
         NULL::VARCHAR AS o_local, NULL::VARCHAR AS o_partitions, NULL::VARCHAR AS o_trasform,
         NULL::VARCHAR AS o_dpr, NULL::VARCHAR AS o_friends_rec, NULL::VARCHAR AS o_input
  FROM toks
  UNION ALL
  SELECT w.request_id, w.i + 1,
         CASE WHEN w.pending IS NOT NULL THEN NULL
              WHEN k.t[w.i + 1] IN ({_VALUE_OPTS}) THEN k.t[w.i + 1] END,
         w.unknown OR (w.pending IS NULL AND k.t[w.i + 1] NOT IN ({_OPTS})),
         w.o_debug OR (w.pending IS NULL AND k.t[w.i + 1] = '--debug'),
         w.o_outputs OR (w.pending IS NULL AND k.t[w.i + 1] = '--outputs'),
         w.o_triangles OR (w.pending IS NULL AND k.t[w.i + 1] = '--triangles'),
         CASE WHEN w.pending = '--local' THEN k.t[w.i + 1] ELSE w.o_local END,
         CASE WHEN w.pending = '--partitions' THEN k.t[w.i + 1] ELSE w.o_partitions END,
         CASE WHEN w.pending = '--trasform' THEN k.t[w.i + 1] ELSE w.o_trasform END,
         CASE WHEN w.pending = '--dpr' THEN k.t[w.i + 1] ELSE w.o_dpr END,
         CASE WHEN w.pending = '--friends-rec' THEN k.t[w.i + 1] ELSE w.o_friends_rec END,
         CASE WHEN w.pending = '--input' THEN k.t[w.i + 1] ELSE w.o_input END
  FROM walk w JOIN toks k ON k.request_id = w.request_id
  WHERE w.i < len(k.t)),
parsed AS (
  SELECT w.* FROM walk w JOIN toks k ON k.request_id = w.request_id WHERE w.i = len(k.t)),
checked AS (
  SELECT *, CASE
    WHEN unknown OR pending IS NOT NULL THEN 'unknown_option'
    WHEN o_input IS NULL THEN 'missing_input'
    WHEN o_local IS NOT NULL AND NOT {_sql_int_ok('o_local', 1, None)} THEN 'bad_local'
    WHEN o_partitions IS NOT NULL AND NOT {_sql_int_ok('o_partitions', 0, 2147483646)}
      THEN 'bad_partitions'
    WHEN o_trasform IS NOT NULL AND NOT {_sql_int_ok('o_trasform', 0, 2)} THEN 'bad_trasform'
    WHEN o_dpr IS NOT NULL AND NOT {_sql_int_ok('o_dpr', 1, 20)} THEN 'bad_dpr'
    WHEN o_friends_rec IS NOT NULL AND NOT {_sql_int_ok('o_friends_rec', 0, 50)}
      THEN 'bad_friends_rec'
  END AS error
  FROM parsed)
"""
RUN_REQUEST_VALIDATION_SQL = _WALK_CTE + """
SELECT request_id, error IS NULL AS valid, error FROM checked
"""
RUN_REQUEST_PLAN_SQL = _WALK_CTE + """
, launched AS (
  SELECT request_id, o_input, o_outputs, 'adjacency_both' AS job, NULL::INTEGER AS param
  FROM checked WHERE error IS NULL AND o_trasform IS NULL AND o_dpr IS NULL
    AND o_friends_rec IS NULL AND NOT o_triangles
  UNION ALL SELECT request_id, o_input, o_outputs, 'pagerank', 8 FROM checked
  WHERE error IS NULL AND o_trasform IS NULL AND o_dpr IS NULL AND o_friends_rec IS NULL
    AND NOT o_triangles
  UNION ALL SELECT request_id, o_input, o_outputs, 'recommendations', 0 FROM checked
  WHERE error IS NULL AND o_trasform IS NULL AND o_dpr IS NULL AND o_friends_rec IS NULL
    AND NOT o_triangles
  UNION ALL SELECT request_id, o_input, o_outputs, 'triangles', NULL FROM checked
  WHERE error IS NULL AND o_trasform IS NULL AND o_dpr IS NULL AND o_friends_rec IS NULL
    AND NOT o_triangles
  UNION ALL SELECT request_id, o_input, o_outputs,
    ['adjacency_in', 'adjacency_out', 'adjacency_both'][TRY_CAST(o_trasform AS INTEGER) + 1], NULL
  FROM checked WHERE error IS NULL AND o_trasform IS NOT NULL
  UNION ALL SELECT request_id, o_input, o_outputs, 'pagerank', TRY_CAST(o_dpr AS INTEGER)
  FROM checked WHERE error IS NULL AND o_dpr IS NOT NULL
  UNION ALL SELECT request_id, o_input, o_outputs, 'recommendations',
    TRY_CAST(o_friends_rec AS INTEGER)
  FROM checked WHERE error IS NULL AND o_friends_rec IS NOT NULL
  UNION ALL SELECT request_id, o_input, o_outputs, 'triangles', NULL
  FROM checked WHERE error IS NULL AND o_triangles)
SELECT request_id, job, param, o_input AS input_path, o_outputs AS save_outputs FROM launched
"""
