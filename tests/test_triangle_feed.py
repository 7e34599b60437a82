"""Triangle counts from the stream equal those of the whole graph."""

import random

import pytest

from edgewise.operators.triangles import vertex_triangle_counts
from edgewise.streaming import feed as st
from edgewise.streaming import triangle_feed as tf
from tests.conftest import as_set
from tests.test_streaming import event, write_files


def invented_events(n, seed):
    """Made-up follows with a hub, self-follows, unknown ends and redelivered copies."""
    rng = random.Random(seed)
    rows = [event(k, rng.choice([0, rng.randrange(25), rng.randrange(25)]),
                  None if k % 17 == 0 else rng.randrange(25), k, k) for k in range(n)]
    rows += rng.sample(rows, n // 5)
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("per_part", [2, 20])
def test_counts_after_every_restart(spark, scratch, monkeypatch, per_part):
    monkeypatch.setattr(tf, "BATCHES_PER_PART", per_part)
    rows = invented_events(140, seed=per_part)
    batches = [rows[k:k + 34] for k in range(0, len(rows), 34)]
    for first, last in ((0, 2), (2, len(batches))):
        write_files(spark, f"{scratch}/feed", batches[first:last], first=first)
        source = st.read_follow_stream(spark, f"{scratch}/feed/part*", files_per_batch=1)
        st.run_to_end([tf.triangle_counts_stream(source, f"{scratch}/out", f"{scratch}/ckpt")])
        seen = [r[1:3] for batch in batches[:last] for r in batch if r[2] is not None]
        want = vertex_triangle_counts(spark.createDataFrame(seen, "src bigint, dst bigint"))
        assert as_set(tf.triangle_counts_table(spark, f"{scratch}/out")) == as_set(want)


def test_replayed_batch_counts_once(spark, scratch):
    """A batch that stopped half-way is given again with the same number."""
    first = spark.createDataFrame([(1, 2), (2, 3), (4, 4)], "src bigint, dst bigint")
    second = spark.createDataFrame([(3, 1), (1, 2), (5, 1), (5, 2)], "src bigint, dst bigint")
    for batch_id, batch in ((0, first), (0, first), (1, second), (1, second)):
        tf._count_batch(scratch, batch, batch_id)
    assert as_set(tf.triangle_counts_table(spark, scratch)) == {
        (1, 2), (2, 2), (3, 1), (4, 0), (5, 1)}
