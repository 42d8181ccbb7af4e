import numpy as np

from orderlake.llm import embeddings
from orderlake.llm.embeddings import near_vectors


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 40)  # many cells, so that pairs cross their borders
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 6))
    x = (centres[rng.integers(0, 30, 600)] + rng.normal(scale=0.25, size=(600, 6))) * rng.uniform(0.1, 9, (600, 1))
    x[50:60] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 6, [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    df = spark.createDataFrame([(i, v, "made up") for i, v in [*rows, rows[7], *enumerate(odd, 600)]],
                               "vec_id long, embedding array<double>, cell string")
    got = {r["vec_id"]: r for r in near_vectors(df).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    smallest = np.arange(600)
    for _ in range(100):
        smallest = np.array([smallest[linked[i]].min() for i in range(600)])
    assert len(got) == 607
    for i in range(600):
        assert (got[i]["n_links"], got[i]["component_id"]) == (linked[i].sum() - 1, smallest[i])
        assert got[i]["kept"] == (smallest[i] == i)
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(600, 607))


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
