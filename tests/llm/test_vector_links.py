"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np

from wattline.llm.vector_links import link_near_vectors

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def brute_force(vectors, cosine=0.95):
    ids = sorted(i for i, v in vectors.items() if usable(v))
    root = {i: i for i in vectors}
    links = dict.fromkeys(vectors, 0)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    rows = {i: np.array(vectors[i], dtype=np.float32).astype(float) for i in ids}
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            x, y = rows[a], rows[b]
            if x @ y / np.sqrt((x @ x) * (y @ y)) >= cosine:
                links[a] += 1
                links[b] += 1
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (links[i], find(i), find(i) == i) for i in vectors}


def usable(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)


def linked(spark, vectors):
    rows = [(i, v, "x") for i, v in vectors.items()]
    df = link_near_vectors(spark.createDataFrame(rows, SCHEMA))
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


def test_groups_of_near_vectors(spark):
    """More than a few cells, with neighbours right above and below the threshold."""
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(300):
        centre = rng.normal(size=24)
        for _ in range(int(rng.integers(1, 7))):
            rows.append(centre + rng.normal(size=24) * rng.choice([0.0, 0.1, 0.2, 0.25]))
    vectors = {i + 1: [float(x) for x in rows[k]] for i, k in
               enumerate(rng.permutation(len(rows)))}
    expected = brute_force(vectors)
    found = linked(spark, vectors)
    total = sum(n for n, _, _ in expected.values())
    assert all(found[i][0] <= expected[i][0] for i in vectors)
    assert sum(n for n, _, _ in found.values()) >= 0.995 * total > 1000


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = {1: None, 2: [], 3: [0.0, 0.0], 4: [nan, 1.0], 5: [inf, 1.0], 6: [None, 1.0],
               7: [1.0, 0.0], 8: [2.0, 0.0], 9: [1.0, 0.0], 10: [-1.0, 0.0], 11: [1e30, 0.0],
               12: [1e-30, 0.0]}
    assert linked(spark, vectors) == brute_force(vectors)


def test_rows_without_id_and_empty_table(spark):
    df = link_near_vectors(spark.createDataFrame(
        [(None, [1.0, 0.0], "x"), (4, [1.0, 0.0], "x"), (4, [1.0, 0.0], "x")], SCHEMA))
    assert sorted(map(tuple, df.collect()), key=str) == sorted(
        [(None, 0, None, True), (4, 1, 4, True), (4, 1, 4, True)], key=str)
    assert link_near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_large_groups_are_dealt_out_without_loss(spark, monkeypatch):
    from wattline.llm import vector_links

    monkeypatch.setattr(vector_links, "BLOCK_BYTES", 2_000)
    rng = np.random.default_rng(4)
    centre = rng.normal(size=16)
    vectors = {i: [float(x) for x in centre + 0.1 * rng.normal(size=16)] for i in range(1, 200)}
    assert linked(spark, vectors) == brute_force(vectors)
