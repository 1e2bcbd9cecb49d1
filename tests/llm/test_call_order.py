"""The order of dependent tool calls, on calls made up for these tests."""

from __future__ import annotations

import random

from hiresight.llm import tool_calls
from hiresight.llm.tool_calls import link_calls, order_calls

CALLS = "conv_id long, call_id string, needs array<string>"


def steps(spark, calls: list[tuple]) -> dict:
    return {(r.conv_id, r.call_id): r.step for r in order_calls(spark.createDataFrame(calls, CALLS)).collect()}


def walked(calls: list[tuple]) -> dict:
    """Calls placed one by one once all they need is placed."""
    placed, waiting = {}, {(conv, call): needs for conv, call, needs in calls}
    while ready := {key for key, needs in waiting.items() if all((key[0], n) in placed for n in needs)}:
        for key in ready:
            placed[key] = max((placed[key[0], n] + 1 for n in waiting.pop(key)), default=0)
    return placed


def test_random_dependencies(spark):
    rng = random.Random(8)
    calls = []
    for conv in range(40):
        n = rng.randint(1, 25)
        for i in range(n):
            # Mostly earlier calls, at times later ones, itself or one that does not exist.
            pool = range(i) if rng.random() < 0.9 else range(n + 1)
            needs = {str(rng.choice(pool)) for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))} if pool else set()
            calls.append((conv, str(i), sorted(needs)))
    assert steps(spark, calls) == walked(calls)


def test_long_chain_circle_and_large_conversation_take_few_rounds(spark, monkeypatch):
    written = []
    stored = tool_calls.stored
    monkeypatch.setattr(tool_calls, "stored", lambda df, label: written.append(label) or stored(df, label))
    chain = [(1, str(i), [str(i - 1)] if i else []) for i in range(1_000)]
    circle = [(2, str(i), [str((i + 1) % 7)]) for i in range(7)] + [(2, "waits", ["3"]), (2, "free", [])]
    large = [(3, str(i), ["0"] if i else []) for i in range(2_000)]
    found = steps(spark, chain + circle + large)
    assert [found[1, str(i)] for i in range(1_000)] == list(range(1_000))
    assert {key: step for key, step in found.items() if key[0] == 2} == {(2, "free"): 0}
    assert sum(step for key, step in found.items() if key[0] == 3) == 1_999
    assert len(written) <= 15


def test_long_texts_and_other_columns(spark):
    text = "long " * 200_000
    calls = [(1, "a", "find", '{"q": "%s"}' % text, 5, "x")] + [(1, "b", "find", "{}", 5, "x")] * 500
    results = [(1, "a", text, 5, "x")] + [(1, "b", "B", 5, "x")] * 500
    linked = link_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, name string, arguments string, row int, status string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string, row int, step string"),
        {"find": {"type": "object"}},
    )
    counts = {row["status"]: row["count"] for row in linked.groupBy("status").count().collect()}
    assert counts == {"linked": 2, "repeated call": 499, "repeated result": 499}
    assert text in linked.where("call_id = 'a'").first()["record"]
