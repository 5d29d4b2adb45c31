"""Hard negatives against brute force, over several shards and clusters."""

import math

import numpy as np

from trackflow.llm import hard_negatives as mined

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, score double"


def brute_force(rows, anchors):
    """All rows of the result by its definition."""
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    out = set()
    for a in anchors:
        scored = sorted((-sum(x * y for x, y in zip(rows[a][1], v)), i, label) for i, (label, v) in rows.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == rows[a][0]][:5]:
            fitting = [(i, -n) for n, i, label in scored if label != rows[a][0] and 50 * -p <= 100 * -n <= 95 * -p]
            out |= {(a, positive, r, i, -p, n) for r, (i, n) in enumerate(fitting[:3], 1)}
    return out


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(mined, "SHARD_VALUES", 2000)
    monkeypatch.setattr(mined, "STEP", 40)
    monkeypatch.setattr(mined, "ANCHORS_PER_CENTRE", 4)
    chance = np.random.default_rng(4)
    centres = chance.normal(size=(6, 8))
    vectors = [(centres[i % 6] + chance.normal(size=8) * (0.2 if i % 3 else 0.6)).astype(np.float32).tolist() for i in range(900)]
    vectors[300:420] = [vectors[300]] * 120
    vectors[30] = [0.0] * 8
    vectors[60] = [0.5, 0.25]
    rows = [(i, v, (i % 6 if i % 5 else i % 4)) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1020, [float("nan")] * 8, 1), (1040, [1.0, None] * 4, 1), (None, [1.0] * 8, 1), (1060, [1.0] * 8, None),
           (1080, [float("inf")] * 8, 1), rows[0], rows[20]]
    table = spark.createDataFrame([(*r, "x", 1.0) for r in rows + odd], SCHEMA)
    got = mined.hard_negatives(table.where("vec_id % 20 = 0"), table).collect()
    expected = brute_force(rows, range(0, 900, 20))
    assert len(got) == len(expected) > 300
    assert {tuple(r) for r in got} == expected


def test_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0], 1, "x", 1.0), (2, [1.0], 2, "x", 1.0)], SCHEMA)
    assert mined.hard_negatives(table.limit(0), table).count() == 0
    assert mined.hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert mined.hard_negatives(table, table).count() == 0
