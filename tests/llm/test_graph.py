"""Connected components on small graphs built here."""

from __future__ import annotations

import random
import uuid
from pathlib import Path

from strata.llm.graph import connected_components


def _shuffles(spark) -> int:
    """Shuffles that the session has made so far; asking for the number takes one more."""
    return spark.sparkContext._jsc.sc().newShuffleId()


def test_components_take_few_shuffles(spark, scratch):
    """Chains, a hub and random links, some repeated, in at most three shuffles a round."""
    rng = random.Random(5)
    edges = [(k, k + 1) for k in range(100, 140)] + [(200, k) for k in range(201, 260)] + [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    edges += edges[::7] + [(5, 5)]
    root = {x: x for e in edges if e[0] != e[1] for x in e}
    for _ in root:
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    run_dir = f"{scratch}/{uuid.uuid4().hex}"
    graph = spark.createDataFrame(edges, "a long, b long")
    before = _shuffles(spark)
    found = connected_components(graph, run_dir)
    used = _shuffles(spark) - before - 1
    rounds = len(list(Path(run_dir).glob("components-[0-9]*")))
    assert {r.node: r.component for r in found.collect()} == root
    assert used <= 3 * rounds + 1
