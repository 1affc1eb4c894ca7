"""Graph jobs against brute-force versions over the odd tables."""

import numpy as np

import compare
from paddock.operators.graph import connected_components
from paddock.plans import driver_graphs

EDGES_SQL = """
WITH c AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
k AS (SELECT c.raceId, c.driverId, min(c.positionOrder) AS po FROM c JOIN races r ON c.raceId = r.raceId
      WHERE c.driverId IS NOT NULL GROUP BY 1, 2)
SELECT a.driverId AS src, b.driverId AS dst, count(*) AS w
FROM k a JOIN k b ON a.raceId = b.raceId AND b.po < a.po GROUP BY 1, 2"""


def dense_pagerank(edges, damping=0.85):
    nodes = sorted(set(edges.src) | set(edges.dst))
    idx = {v: i for i, v in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for s, d, w in edges.itertuples(index=False):
        m[idx[s], idx[d]] += w
    out = m.sum(1)
    p = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        nz = out > 0
        nxt = (1 - damping) / len(nodes) + damping * ((p[nz] / out[nz]) @ m[nz] + p[~nz].sum() / len(nodes))
        if np.abs(nxt - p).sum() < 1e-15:
            return dict(zip(nodes, nxt))
        p = nxt
    return dict(zip(nodes, p))


def test_pagerank_equals_dense_power_iteration(spark):
    tables = compare.data_dir("odd")
    expected = dense_pagerank(compare.duck(tables).execute(EDGES_SQL).fetchdf())
    got = {r.driver_id: r.score for r in driver_graphs.head_to_head_pagerank_job(spark, tables).collect()}
    assert set(got) == set(expected)
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_of_a_made_up_chain(spark):
    # Nodes 1-2-3 chained through two groups, 7 alone, 5-6 together.
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (7, "c"), (5, "d"), (6, "d")]
    df = spark.createDataFrame(rows, "node long, group string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 7, 5: 5, 6: 5}


def test_a_long_chain_is_one_component(spark):
    # Ids in shuffled order along the chain, so labels travel far.
    order = [int(i) for i in np.random.default_rng(5).permutation(60)]
    rows = [(node, g) for g, pair in enumerate(zip(order, order[1:])) for node in pair]
    got = connected_components(spark.createDataFrame(rows, "node long, group long")).collect()
    assert len(got) == 60 and {r.component for r in got} == {0}
