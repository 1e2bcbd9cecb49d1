"""Tool calls and vector search on small rows made up for these tests."""

from __future__ import annotations

import json

import numpy as np

from hiresight.llm import jobs
from hiresight.llm.tool_calls import link_calls
from hiresight.llm.vector_search import nearest_vectors

SCHEMA = {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}}
CALLS = "conv_id long, call_id string, name string, arguments string"
RESULTS = "conv_id long, call_id string, content string"


def test_tool_calls(spark):
    calls = [
        (1, "a", "find", '{"q": "x", "n": 1}'),
        (1, "b", "find", '{"n": 2, "q": {"$result": "a"}}'),
        (1, "c", "find", '{"q": {"$result": "b"}, "more": {"$result": "a"}}'),
        (1, "d", "find", '{"q": {"$result": "gone"}}'),
        (2, "a", "find", '{"q": 5}'),
        (2, "b", "other", "{}"),
        (2, "c", "find", "not json"),
        (2, "d", "find", None),
        (2, "d", "find", None),
        (None, "a", "find", "{}"),
    ]
    results = [(1, "a", "A"), (1, "b", "B"), (1, "a", "Z"), (2, "a", None), (3, "a", "x")]
    linked = link_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), {"find": SCHEMA})
    rows = linked.collect()
    usual = {"linked", "no result", "unordered"}
    assert sorted((r.status, str(r.conv_id), r.call_id, r.problem) for r in rows if r.status not in usual) == [
        ("empty result", "2", "a", None),
        ("repeated call", "2", "d", "arguments is not of type object"),
        ("repeated result", "1", "a", None),
        ("result without call", "3", "a", None),
        ("unidentified call", "None", "a", "arguments.q is missing"),
    ]
    assert [json.loads(r.record)["result"] for r in rows if r.status in ("repeated result", "result without call")] == ["Z", "x"]
    found = {(r.conv_id, r.call_id): r for r in rows if r.status in usual}
    assert len(found) == 8
    assert {k: (r.step, r.status) for k, r in found.items()} == {
        (1, "a"): (0, "linked"),
        (1, "b"): (1, "linked"),
        (1, "c"): (2, "no result"),
        (1, "d"): (None, "unordered"),
        (2, "a"): (0, "no result"),
        (2, "b"): (0, "no result"),
        (2, "c"): (0, "no result"),
        (2, "d"): (0, "no result"),
    }
    assert found[1, "a"].record == '{"arguments":{"n":1,"q":"x"},"id":"a","name":"find","result":"A"}'
    assert found[1, "b"].problem is None and json.loads(found[1, "b"].record)["result"] == "B"
    assert found[2, "a"].problem == "arguments.q is not of type string"
    assert found[2, "b"].problem == "unknown tool" and found[2, "c"].problem == "arguments are not JSON"
    empty = link_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), {})
    assert empty.count() == 0


def test_nearest_vectors_are_exact_at_factor_one(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 6)).round(1).tolist()
    vectors[100:400] = [vectors[0]] * 300  # one vector on many rows
    odd = [None, [0.0] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = list(enumerate(vectors + odd))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0"), k=5).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    x = np.array(vectors)
    for q in range(0, 700, 20):
        scores = (x * x[q]).sum(1)
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-round(scores[i], 9), i))[:5]
        assert [i for i, _ in found[q]] == best
        assert np.allclose([s for _, s in found[q]], scores[best])
    assert set(found) == set(range(0, 700, 20))
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_among_many_equal_vectors(spark, tmp_path):
    """A third of the vectors are equal, and the smallest ids among them must be found."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3_000, 64))
    x[rng.permutation(3_000)[:1_000]] = x[0]
    x = (x / np.sqrt((x**2).sum(1))[:, None]).astype(np.float32)
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<float>")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = {}
    for r in jobs.nearest_embeddings(spark, str(tmp_path)).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    scores = np.round(x[::20].astype(float) @ x.T.astype(float), 12)
    for q, row in zip(range(0, 3_000, 20), scores):
        row[q] = -np.inf
        assert found[q] == np.lexsort((np.arange(3_000), -row))[:20].tolist()
