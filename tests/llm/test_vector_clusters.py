"""Clusters against plain comparisons of all vectors with all centroids."""

import hashlib

import numpy as np

from tillroll.llm.vector_clusters import Cells, Nearest, cluster_vectors, usable

SCHEMA = "vec_id long, embedding array<float>, cluster int"


def _by_comparing(rows, clusters=40, rounds=5):
    kept = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(np.int64) for i, v in rows}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    ids, whole, centroids = list(kept), np.stack(list(kept.values())), np.stack([kept[i] for i in first])
    for step in range(rounds + 1):
        distance = ((whole[:, None] - centroids) ** 2).sum(2)
        nearest = distance.argmin(1)
        if step < rounds:
            for number in set(nearest.tolist()):
                own = whole[nearest == number]
                centroids[number] = own.sum(0) // len(own)
    found = distance.min(1)
    return {(i, int(c), int(d), int(found[nearest == c].sum()), int(found.sum()),
             hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in zip(ids, nearest, found)}


def test_equals_comparing_all(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(rng.normal(0, 0.2, 64), 0.1, (80, 64)) for _ in range(12)])
    vectors[100:400] = vectors[100]
    vectors[7, 3] = 9000
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, []), (5002, [0.5] * 63), (5003, [None] + [0.5] * 63), (5004, [float("nan")] + [0.5] * 63),
           (5005, [float("-inf")] * 64)]
    df = spark.createDataFrame([(*row, 0) for row in rows + odd], SCHEMA)
    got = [tuple(row) for row in cluster_vectors(df).collect()]
    assert len(got) == len(rows) and set(got) == _by_comparing(rows)

    few = df.filter("vec_id < 3")
    assert {tuple(row) for row in cluster_vectors(few).collect()} == _by_comparing(rows[:3])
    assert cluster_vectors(df.filter("vec_id >= 5000")).count() == 0
    assert df.filter(usable(df["embedding"])).count() == len(rows)


def test_intervals_hold_every_distance():
    rng = np.random.default_rng(6)
    whole = rng.normal(0, 40, (500, 64)).astype(np.int64)
    whole[0] = 100_000
    cells = Cells(whole[1:200], whole.min(0), whole.max(0))
    centroids = whole[:30]
    numbers = cells.unpack(cells.pack(whole))
    low, high = Nearest(cells, centroids).intervals(numbers, (whole ** 2).sum(1))
    distance = ((whole[:, None] - centroids) ** 2).sum(2)
    assert (low <= distance).all() and (distance <= high).all()
    assert numbers.max() == 63 and (low[1:] > high[1:].min(1, keepdims=True)).mean() > 0.5
