"""Near duplicates by a grouped prefix join on word shingles.

The shingles of every document are put in one order, rare ones first.  Two sets
that are alike enough must share one of the first few shingles, their prefixes.
Documents with identical prefixes and set size form one group; shingles that
only one group has are left out.  The others' groups are expanded to their
members, pairs of which are filtered by size and place of the shared shingle.
Those that pass are compared by a small bitmap of each set, which proves for most
of them that too many shingles differ; only the whole sets of the rest are moved
and compared.

Sets that belong together are found in two steps, so that a large group of
copies never costs all its pairs.  First every set is compared with the hub of
each shared shingle, the set with the fewest rarer shingles before it, which in
a family of copies is closest to their origin.  Then the remaining pairs are
compared, but only between sets not connected yet; that is exhaustive, as no
other pair could join two components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.llm.arrow_text import flat_bytes, mix, shingle_sets, slices, words
from edgewise.llm.frequency import bucket, bucket_counts
from edgewise.llm.joins import connected_components, match_ids, saved, sized
from edgewise.session import new_work_dir


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    return shingle_sets(words(*flat_bytes(texts)), size)


def _set_hash(shingles: np.ndarray) -> int:
    """One number for a whole set (or, for an ordered prefix, a whole sequence)."""
    with_place = shingles ^ mix(np.arange(1, len(shingles) + 1, dtype=np.uint64))
    return int(mix(np.array([mix(with_place).sum(dtype=np.uint64)])).view(np.int64)[0])


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """A set's hashes as bits: two to four for each shingle, a power of two in all."""
    size = max(64, 2 << int(len(shingles) - 1).bit_length())
    bits = np.zeros(size, np.uint8)
    bits[(shingles & np.uint64(size - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view(np.int64)


def _bits_allow(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` may be alike enough, by their bitmaps.

    Every bit that one set has and the other lacks stands for at least one
    shingle that the other lacks.  A longer bitmap is folded to the shorter one.
    """
    def folded(own: str, other: str) -> Column:
        bits, half = F.col(f"{own}.bits"), F.size(f"{other}.bits")
        return F.when(F.size(bits) > half, F.zip_with(
            F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseOR(y))
        ).otherwise(bits)

    def at_most_shared(own: str, other: str) -> Column:
        missing = F.zip_with(folded(own, other), folded(other, own),
                             lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y))))
        return F.col(f"{own}.n") - F.aggregate(missing, F.lit(0), lambda total, n: total + n)

    shared = F.least(at_most_shared("a", "b"), at_most_shared("b", "a"))
    return (100 + percent) * shared >= percent * (F.col("a.n") + F.col("b.n"))


def measure_sets(docs: DataFrame, id_col: str, text_col: str, size: int,
                 percent: int) -> DataFrame:
    """``id``, ``n`` (set size), ``set``, ``group``, ``prefix`` and ``bits`` of every document.

    ``set`` names the shingle set, ``group`` its prefix and size; both are null
    for a document without words.  ``bits`` is the set's bitmap.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    counts = docs.sparkSession.sparkContext.broadcast(bucket_counts(
        source, lambda texts: np.concatenate([np.zeros(0, np.uint64), *_sets(texts, size)])))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for shingles in _sets(part.column("text"), size):
                    n = len(shingles)
                    if n == 0:
                        rows.append((0, None, None, np.zeros(0, np.int64), np.zeros(0, np.int64)))
                        continue
                    order = np.lexsort((shingles, counts.value[bucket(shingles)]))
                    prefix = shingles[order[:n - -(-percent * n // 100) + 1]]
                    group = _set_hash(np.append(prefix, np.uint64(n)))
                    rows.append((n, _set_hash(shingles), group, prefix.view(np.int64), _bitmap(shingles)))
                n, whole, group, prefix, bits = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n, pa.int64()), pa.array(whole, pa.int64()),
                     pa.array(group, pa.int64()), pa.array(prefix, pa.list_(pa.int64())),
                     pa.array(bits, pa.list_(pa.int64()))],
                    ["id", "n", "set", "group", "prefix", "bits"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        measure, f"id {id_type}, n bigint, `set` bigint, `group` bigint, prefix array<bigint>, "
                 "bits array<bigint>")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sets may be alike enough, by size and by what is left from a shared shingle on.

    The first shingle that two sets share leaves each with the shingles from
    its place on; a pair that passes at no shared shingle is not alike enough.
    """
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    left = F.least(n_a - F.col(f"{a}.place"), n_b - F.col(f"{b}.place"))
    return ((100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b))
            & ((100 + percent) * left >= percent * (n_a + n_b)))


def _verify(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, measured: DataFrame,
            keys: DataFrame, size: int, percent: int, work: str) -> DataFrame:
    """The pairs ``a``, ``b`` of set names whose whole sets are alike enough."""
    def owners(found: DataFrame) -> DataFrame:
        """One document, ``key``, of every set in the pairs."""
        named = found.select(F.col("a").alias("set")).union(found.select("b")).distinct()
        return named.join(keys.select("set", F.col("id").alias("key")), "set")

    pairs = saved(pairs.distinct(), f"{work}/candidates")
    maps = measured.join(sized(saved(owners(pairs).withColumnRenamed("set", "owned"), f"{work}/owners")),
                         (F.col("id") == F.col("key")) & (F.col("set") == F.col("owned")))
    maps = saved(maps.select("set", "n", "bits").dropDuplicates(["set"]), f"{work}/bitmaps")
    left, right = (maps.select(F.col("set").alias(name), F.struct("n", "bits").alias(f"{name}_map"))
                   for name in ("a", "b"))
    pairs = saved(pairs.join(left, "a").join(right, "b").select(
        F.struct(F.col("a").alias("set"), "a_map.*").alias("a"),
        F.struct(F.col("b").alias("set"), "b_map.*").alias("b")).where(_bits_allow(percent))
        .select(F.col("a.set").alias("a"), F.col("b.set").alias("b")), f"{work}/pairs")
    ids = saved(owners(pairs).select(F.col("key").alias("id")), f"{work}/ids")
    wanted = match_ids(docs.select(docs[id_col].alias("key"),
                                   docs[text_col].cast("string").alias("text")), "key", ids)

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [s for s in _sets(part.column("text"), size) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_hash(s) for s in sets], pa.int64()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["set", "shingles"])

    sets = saved(wanted.select("text").mapInArrow(rebuild, "`set` bigint, shingles array<bigint>"),
                 f"{work}/sets")
    left = sets.toDF("a", "left").join(sized(pairs), "a")
    right = sets.toDF("b", "right").join(sized(saved(pairs.select("b").distinct(), f"{work}/b")),
                                         "b", "left_semi")
    both = (left.join(right, "b")
            .withColumn("shared", F.size(F.array_intersect("left", "right"))))
    union = F.size("left") + F.size("right") - F.col("shared")
    # Without a step after the join, Spark can split a set that many others are compared with.
    return saved(both.where(100 * F.col("shared") >= percent * union).select("a", "b"),
                 f"{work}/links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = 5, percent: int = 80) -> DataFrame:
    """Which documents are near copies, as components of linked documents.

    Two documents link when their sets of distinct ``size``-word shingles (words
    between white space, A-Z in lower case) have a Jaccard similarity of at
    least ``percent`` %.  Returns the id column, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links.  A shorter text has
    its word sequence as its one shingle; a null or empty text links with
    nothing; rows that repeat an id appear each; other columns are not read.
    """
    work = new_work_dir(docs.sparkSession, "jaccard-join")
    measured = saved(measure_sets(docs, id_col, text_col, size, percent), f"{work}/measured")
    keys = saved(measured.where("`set` is not null").groupBy("set").agg(
        F.min("id").alias("id"), F.max("group").alias("group"), F.max("n").alias("n")),
        f"{work}/keys")
    members = keys.select("group", "set", "n")

    prefixes = measured.select("group", F.posexplode("prefix").alias("place", "shingle"))
    shared = saved(prefixes.groupBy("shingle").agg(
        F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo < hi").select("shingle"),
        f"{work}/shared")
    several = saved(keys.groupBy("group").count().where("count > 1").select("group"),
                    f"{work}/several")
    within = measured.join(sized(several), "group").select(
        "group", F.lit(0).alias("place"), F.col("prefix")[0].alias("shingle"))
    members = saved(prefixes.join(shared, "shingle").select("group", "place", "shingle")
                    .union(within).distinct().join(members, "group"), f"{work}/members")

    rank = F.struct("place", F.xxhash64("set"), "set", "n")
    hubs = members.groupBy("shingle").agg(F.min(rank).alias("hub")).select(
        "shingle", "hub.place", "hub.set", "hub.n")
    near_hub = (members.alias("a").join(hubs.alias("b"), F.col("a.shingle") == F.col("b.shingle"))
                .where((F.col("a.set") != F.col("b.set")) & _may_link("a", "b", percent))
                .select(F.col("a.set").alias("a"), F.col("b.set").alias("b")))
    check = (docs, id_col, text_col, measured, keys, size, percent)
    links = _verify(near_hub, *check, f"{work}/hubs")

    found = connected_components(links)
    labelled = members.join(found, members["set"] == found["node"], "left").select(
        "shingle", "place", "set", "n", F.coalesce("component", "set").alias("component"))
    labelled = saved(labelled, f"{work}/labelled")
    # Of each shingle's sets, those outside its largest component meet all others.
    sizes = labelled.groupBy("shingle", "component").count()
    main = (sizes.groupBy("shingle").agg(F.max_by("component", "count").alias("main"),
                                         F.count("*").alias("components"))
            .where("components > 1").select("shingle", "main"))
    mixed = labelled.join(main, "shingle")
    outside = mixed.where("component <> main")
    rest = (outside.alias("a").join(mixed.alias("b"),
                                    (F.col("a.shingle") == F.col("b.shingle"))
                                    & (F.col("a.component") != F.col("b.component"))
                                    & _may_link("a", "b", percent))
            .select(F.least("a.set", "b.set").alias("a"), F.greatest("a.set", "b.set").alias("b")))
    links = links.union(_verify(rest, *check, f"{work}/rest"))

    sets = connected_components(links)
    labels = (measured.select("id", "n", "set")
              .join(sets, measured["set"] == sets["node"], "left")
              .withColumn("component", F.coalesce("component", "set")))
    lowest = saved(labels.where("component is not null").groupBy("component").agg(
        F.min("id").alias("lowest")), f"{work}/lowest")
    return labels.join(lowest, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("lowest", "id").alias("component_id"))
