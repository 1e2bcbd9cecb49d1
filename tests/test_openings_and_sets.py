"""Openings, the stored wide table, skill sets and pay effects on rows made up for these tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from hiresight.operators import effects, skill_sets, wide
from hiresight.operators.openings import job_openings
from hiresight.sources.store import ResultStore
from hiresight.sources.tables import ADVERTS_SCHEMA
from tests.fixture import DS, make_tables, rows


def advert(job, day, company="a", title="t", place="p", via="board"):
    return (job, company, DS, title, place, via, None, day and datetime(2023, 1, 1, 9) + timedelta(days=day))


def openings_of(spark, scratch, made, **options):
    found = job_openings(spark.createDataFrame(made, ADVERTS_SCHEMA).repartition(3), scratch, **options)
    return sorted(rows(found))


def test_gap_of_exactly_the_limit_continues_an_opening(spark, scratch):
    made = [advert(5, 1), advert(3, 31), advert(1, 61, via="other"), advert(2, 92, via=None)]
    assert openings_of(spark, scratch, made) == [
        (2, "a", "t", "p", 1, 0, date(2023, 4, 3), date(2023, 4, 3)),
        (5, "a", "t", "p", 3, 2, date(2023, 1, 2), date(2023, 3, 3)),
    ]


def test_missing_texts_and_dates_stand_alone(spark, scratch):
    made = [advert(1, 1), advert(2, None), advert(3, 1, company=None), advert(4, 1, title=None), advert(5, 1, place="p ")]
    assert [row[0] for row in openings_of(spark, scratch, made)] == [1, 2, 3, 4, 5]
    assert openings_of(spark, scratch, []) == []


def test_opening_with_most_of_the_rows(spark, scratch):
    made = [advert(i, 1 + i % 300, via=f"b{i % 7}") for i in range(3_000)] + [advert(5_000 + i, 1, company=f"c{i}") for i in range(50)]
    found = openings_of(spark, scratch, made, max_gap_days=1)
    assert found[0][4:6] == (3_000, 7) and len(found) == 51
    per_posting = ResultStore(spark, scratch).read("posting_openings")
    assert per_posting.where("opening_id = 0").count() == 3_000 and per_posting.count() == 3_050


def test_wide_table_is_replaced_and_read_by_role_and_month(spark, scratch):
    one = datetime(2023, 1, 5)
    postings = [
        (1, DS, None, None, None, one),
        (2, "", "x", None, None, one),
        (3, None, "x", None, None, one),
        (4, DS, "x", None, None, None),
        (5, "a/b=c% " + "long " * 100, "x", None, None, one),
    ]
    wide.store_wide_postings(make_tables(spark), scratch)
    assert wide.store_wide_postings(make_tables(spark, postings=postings), scratch).count() == 5
    store, month = ResultStore(spark, scratch), date(2023, 1, 1)
    for job, role, when in [(1, DS, month), (2, "", month), (3, None, month), (4, DS, None), (5, postings[4][1], month)]:
        found = wide.read_wide_postings(store, role, when)
        assert [(row["job_id"], row["job_title_short"]) for row in found.collect()] == [(job, role)]
    assert wide.read_wide_postings(store, DS, date(2022, 12, 1)).isEmpty()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(role_folder" in plan


def test_learning_everything_covers_every_posting(spark):
    t = make_tables(spark)
    path = rows(skill_sets.skill_learning_path(t, k=100))
    # Only elixir completes a posting by itself.
    assert [row[0] for row in path] == [1, 2, 3, 4, 5]
    assert path[0][1:4] == ("elixir", 1, 1) and path[-1][3:] == (5, 100.0)
    assert rows(skill_sets.skill_learning_path(make_tables(spark, links=[]))) == []


def test_sets_have_no_longest_size(spark):
    catalog = [(i, f"s{i:02}") for i in range(9)]
    postings = [(i, DS, None, None, None, None) for i in range(4)]
    t = make_tables(spark, postings, catalog, [(job, i) for job in range(4) for i in range(9 - job)])
    found = rows(skill_sets.frequent_skill_sets(t, more_than=1, min_share=0.5))
    assert len(found) == sum(1 for bits in range(2**8) if bits.bit_count() >= 3)
    assert ([f"s{i:02}" for i in range(8)], 8, 2) in found
    assert {row[2] for row in rows(skill_sets.frequent_skill_sets(t, more_than=1, min_share=0.75))} == {3, 4}
    assert rows(skill_sets.frequent_skill_sets(make_tables(spark, links=[]))) == []


def test_names_asked_for_together_get_equal_effects(spark):
    catalog = [(0, "a"), (1, "b"), (2, "c"), (3, "d")]
    postings = [(i, DS, None, None, Decimal(100_000 + 7_001 * i % 9_000), None) for i in range(40)]
    links = [(i, s) for i in range(40) for s in range(4) if i % (2 + s // 2) == 0 or s == 3]
    found = {row[0]: row[1:] for row in rows(effects.skill_pay_effects(make_tables(spark, postings, catalog, links)))}
    assert found["a"] == found["b"] and found["a"][0] == 20
    assert found["d"] == (40, 0.0)  # carried by every posting, so the base tells it all
    assert rows(effects.skill_pay_effects(make_tables(spark, links=[]))) == []
