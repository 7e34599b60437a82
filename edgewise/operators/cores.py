"""Core numbers: how deep in the densely linked part of the graph each vertex lies.

The core number of a vertex is the largest k for which at least k of its
neighbours have a core number of k or more.  Starting from the number of
neighbours, every vertex applies this rule to the numbers its neighbours have so
far; the numbers only fall, and those that no longer change are the core numbers.

Links stay where they are, in parts (see :mod:`edgewise.functions.flows`).  A round
tells each part by how much its vertices' neighbours fell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.flows import Rounds, graph_parts, packed, unpacked
from edgewise.functions.steps import Steps
from edgewise.operators.graph import links, vertices


def _first_state(item: tuple) -> tuple:
    """Every vertex at its number of neighbours, which no part has been told yet."""
    part, block = item
    core = np.bincount(block["target"], minlength=len(block["ids"]))
    return part, {"core": core, "change": core, "known": np.zeros(sum(n for _, n in block["sizes"]), dtype=np.int64)}


def _tell(items: Iterable) -> Iterator[tuple]:
    """By how much the numbers of this part's vertices changed, where others have to know."""
    items = iter(items)
    for part, block in items:
        change = next(items)[1]["change"]
        for reader, places in block["readers"]:
            if change[places].any():
                yield reader, (part, packed(change[places]))


def _receive(items: Iterable) -> Iterator[tuple]:
    """The rule, for the vertices with too few neighbours of their own number or more."""
    items = iter(items)
    for part, block in items:
        state = next(items)[1]
        told = dict(news for _, news in items)
        known = state["known"] + np.concatenate([
            np.zeros(0, dtype=np.int64),
            *(unpacked(told[k], n) if k in told else np.zeros(n, dtype=np.int64) for k, n in block["sizes"])])
        source, target, core = block["source"], block["target"], state["core"].copy()
        holds = np.bincount(target[known[source] >= core[target]], minlength=len(core)) >= core
        again = ~holds[target]
        target, number = target[again], known[source[again]]
        order = np.lexsort((-number, target))
        target, number = target[order], number[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        core[~holds] = np.bincount(target[number > place], minlength=len(core))[~holds]
        yield part, {"core": core, "change": core - state["core"], "known": known}


def core_numbers(edges: DataFrame) -> DataFrame:
    """``id, core`` for every vertex; 0 if it is linked to no other.

    Direction, parallel edges and self-loops do not matter.  The number of rounds
    depends on how far a change has to travel, so a very long chain takes many.
    """
    steps = Steps(edges.sparkSession, "core-numbers")
    pairs, seen = steps.save_and_measure(links(edges).select("u", "v"), n=F.count(F.lit(1)))
    near = pairs.union(pairs.select("v", "u")).toDF("src", "dst").withColumn("n", F.lit(1).cast("bigint"))
    members = vertices(edges).select("id", F.lit(0).alias("out"), F.lit(0).alias("start"))
    rounds = Rounds(graph_parts(near, members, 2 * seen["n"]), _first_state)
    while any(rounds.advance(_tell, _receive, lambda item: bool(item[1]["change"].any()))):
        pass
    cores = steps.save(rounds.values(lambda block, state: (block["ids"], state["core"]), "core", np.int64))
    rounds.close()
    return cores
