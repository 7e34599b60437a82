"""Streaming feed jobs: exactly-once ingest across batches and restarts."""

import datetime as dt

from edgewise.operators import graph as g
from edgewise.streaming import feed as st

T0 = dt.datetime(2026, 1, 1)


def event(i, src, dst, follow_min, receive_min):
    return (i, src, dst, T0 + dt.timedelta(minutes=follow_min),
            T0 + dt.timedelta(minutes=receive_min))


BATCHES = [  # invented feed rows; row 2 is redelivered in the second file
    [event(1, 1, 2, 0, 1), event(2, 2, 1, 5, 6), event(3, None, 2, 6, 7)],
    [event(2, 2, 1, 5, 6), event(4, 1, 2, 8, 9), event(5, 3, 3, 60 * 30, 60 * 30 + 1)],
    [event(6, 1, 3, 10, 60 * 24 * 2), event(7, 3, 1, 11, 60 * 24 * 2 + 1),
     event(7, 3, 1, 11, 60 * 24 * 2 + 1), event(8, 4, 5, 60 * 24 * 6, 60 * 24 * 6 + 1)],
]


def write_files(spark, folder, batches, first=0):
    for n, rows in enumerate(batches, first):
        (spark.createDataFrame(rows, st.FOLLOW_EVENTS_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/part{n}"))


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    feed, work = f"{scratch}/feed", f"{scratch}/work"
    write_files(spark, feed, BATCHES[:2])
    source = st.read_follow_stream(spark, f"{feed}/part*", files_per_batch=1)
    st.run_to_end(st.ingest_edges(source, f"{work}/edges", f"{work}/rejects", f"{work}/ckpt"))
    write_files(spark, feed, BATCHES[2:], first=2)  # a third file arrives; restart
    source = st.read_follow_stream(spark, f"{feed}/part*", files_per_batch=1)
    st.run_to_end(st.ingest_edges(source, f"{work}/edges", f"{work}/rejects", f"{work}/ckpt"))
    edges = spark.read.schema(st.EDGE_SCHEMA).parquet(f"{work}/edges")
    assert sorted(r.event_id for r in edges.collect()) == [1, 2, 4, 5, 6, 7, 8]
    assert spark.read.parquet(f"{work}/rejects").count() == 1

    stream = spark.readStream.schema(st.EDGE_SCHEMA).parquet(f"{work}/edges")
    st.run_to_end([st.degree_counts_stream(stream, f"{work}/deg", f"{work}/ckpt/deg")])
    got = {tuple(r) for r in st.latest_rows(
        spark, f"{work}/deg", ["id"],
        "id bigint, in_degree bigint, out_degree bigint, degree bigint").collect()}
    want = {tuple(r) for r in g.degrees(edges.select("src", "dst")).collect()}
    assert got == want


def test_hourly_counts_and_friendships(spark, scratch):
    feed, work = f"{scratch}/feed", f"{scratch}/work"
    write_files(spark, feed, BATCHES)
    source = st.read_follow_stream(spark, f"{feed}/part*", files_per_batch=1)
    st.run_to_end(st.ingest_edges(source, f"{work}/edges", f"{work}/rejects", f"{work}/ckpt"))
    stream = spark.readStream.schema(st.EDGE_SCHEMA).parquet(f"{work}/edges")
    st.run_to_end([st.hourly_follows_stream(stream, f"{work}/hourly", f"{work}/ckpt/h")])
    hourly = {r.window_start: r.n_follows for r in st.hourly_follows_table(
        spark, f"{work}/hourly", f"{work}/ckpt/h").collect()}
    assert hourly == {T0: 5, T0 + dt.timedelta(hours=30): 1, T0 + dt.timedelta(days=6): 1}
    finalised = spark.read.schema(st.HOURLY_SCHEMA).parquet(f"{work}/hourly").collect()
    assert {r.window_start for r in finalised} == {T0, T0 + dt.timedelta(hours=30)}

    source = st.read_follow_stream(spark, f"{feed}/part*", files_per_batch=1)
    st.run_to_end([st.new_friendships_stream(source, f"{work}/friends", f"{work}/ckpt/f")])
    formed = {(r.a, r.b): r.formed_at for r in spark.read.schema(
        st.FRIENDSHIP_SCHEMA).parquet(f"{work}/friends/batch_id=*").collect()}
    assert formed == {(1, 2): T0 + dt.timedelta(minutes=6),
                      (1, 3): T0 + dt.timedelta(minutes=60 * 24 * 2 + 1)}


def test_late_events_are_counted_everywhere_after_a_restart(spark, scratch):
    """Three files, the last one three days behind the others, read in two runs."""
    day = 60 * 24
    batches = [[event(1, 1, 2, 5 * day, 5 * day)], [event(2, 2, 1, 5 * day + 70, 5 * day + 70)],
               [event(3, 1, 3, 2 * day, 2 * day), event(1, 1, 2, 5 * day, 5 * day)]]
    feed, work = f"{scratch}/feed", f"{scratch}/work"
    for first, files in ((0, batches[:2]), (2, batches[2:])):
        write_files(spark, feed, files, first=first)
        source = st.read_follow_stream(spark, f"{feed}/part*", files_per_batch=1)
        st.run_to_end(st.ingest_edges(source, f"{work}/edges", f"{work}/rejects", f"{work}/c"))
        edges = spark.readStream.schema(st.EDGE_SCHEMA).parquet(f"{work}/edges")
        st.run_to_end([st.degree_counts_stream(edges, f"{work}/deg", f"{work}/c/deg"),
                       st.hourly_follows_stream(edges, f"{work}/hourly", f"{work}/c/hourly")])
    stored = spark.read.schema(st.EDGE_SCHEMA).parquet(f"{work}/edges").collect()
    assert sorted(r.event_id for r in stored) == [1, 2, 3]
    degrees = st.latest_rows(spark, f"{work}/deg", ["id"], "id bigint, degree bigint").collect()
    assert {tuple(r) for r in degrees} == {(1, 3), (2, 2), (3, 1)}
    hourly = st.hourly_follows_table(spark, f"{work}/hourly", f"{work}/c/hourly").collect()
    assert sum(r.n_follows for r in hourly) == 3


def test_a_friendship_is_emitted_once_across_restarts(spark, scratch):
    batches = [[event(1, 1, 2, 0, 1), event(2, 4, 3, 1, 2)],
               [event(3, 2, 1, 5, 6), event(4, 5, 5, 6, 7)],
               [event(5, 1, 2, 8, 9), event(6, 3, 4, 9, 10), event(3, 2, 1, 5, 6)]]
    for n, rows in enumerate(batches):
        write_files(spark, f"{scratch}/feed", [rows], first=n)
        source = st.read_follow_stream(spark, f"{scratch}/feed/part*", files_per_batch=1)
        st.run_to_end([st.new_friendships_stream(source, f"{scratch}/friends", f"{scratch}/c")])
    formed = spark.read.schema(st.FRIENDSHIP_SCHEMA).parquet(f"{scratch}/friends/batch_id=*")
    assert sorted(tuple(r) for r in formed.collect()) == [
        (1, 2, T0 + dt.timedelta(minutes=6)), (3, 4, T0 + dt.timedelta(minutes=10))]
