"""Jobs that work in rounds on a graph, against plain computations on made-up graphs."""

import random

import numpy as np
import pytest

from quarry.operators import traversal
from quarry.operators.graph import Graph, with_missing_endpoints


def _graph(spark, pairs, vertices=()):
    edges = spark.createDataFrame(pairs, "src long, dst long")
    return Graph(with_missing_endpoints(spark.createDataFrame([(v,) for v in vertices], "id long"), edges), edges)


def _random_pairs(seed):
    # Loops, dead ends, parallel edges and a part that nothing leads to.
    rng = random.Random(seed)
    pairs = [(rng.randrange(12), rng.randrange(16)) for _ in range(30)]
    return pairs + pairs[:5] + [(3, 3), (20, 21), (21, 20)]


def test_fewest_edges(spark):
    pairs = _random_pairs(4) + [(k, k + 1) for k in range(30, 38)] + [(pairs_end, 30) for pairs_end in (15,)]
    want, frontier = {0: 0}, {0}
    while frontier:
        frontier = {b for a, b in pairs if a in frontier} - set(want)
        want |= dict.fromkeys(frontier, max(want.values()) + 1)
    edges = _graph(spark, pairs).edges
    assert dict(map(tuple, traversal.fewest_edges(edges, 0).collect())) == want
    assert traversal.fewest_edges(edges, 99, "legs").collect() == [(99, 0)]


@pytest.mark.parametrize("pairs", [_random_pairs(7), [(k, k + 1) for k in range(12)], [(1, 1)]])
def test_pagerank_solves_its_equations(spark, pairs):
    graph = _graph(spark, pairs, [50, 51])
    got = dict(map(tuple, traversal.pagerank(graph).collect()))
    ids = sorted({v for pair in pairs for v in pair} | {50, 51})
    moves = np.zeros((len(ids), len(ids)))
    for a, b in pairs:
        moves[ids.index(a), ids.index(b)] += 1
    leaving = moves.sum(1, keepdims=True)
    moves = np.where(leaving > 0, moves / np.maximum(leaving, 1), 1 / len(ids))
    want = np.linalg.solve(np.eye(len(ids)) - 0.85 * moves.T, np.full(len(ids), 0.15 / len(ids)))
    assert sorted(got) == ids and [got[v] for v in ids] == pytest.approx(want, rel=1e-4)


def test_pagerank_of_an_empty_graph(spark):
    assert traversal.pagerank(_graph(spark, [])).collect() == []
