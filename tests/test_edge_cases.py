"""Edge cases: empty tables, null names, ties, undated postings, exact rounding, time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from hiresight.operators import demand, links, quality, trend
from tests.fixture import CATALOG, LINKS, POSTINGS, make_tables, rows

DS = "Data Scientist"


def test_null_names_group_but_never_match(spark):
    catalog = CATALOG + [(8, None), (9, None)]
    t = make_tables(spark, catalog=catalog, links=LINKS + [(1, 8), (1, 9)])
    assert sorted(rows(quality.duplicate_skill_names(t)), key=str) == sorted([("ruby", 2), (None, 2)], key=str)
    assert rows(quality.duplicate_skill_ids(t)) == [(4, "ruby"), (5, "ruby")]
    assert rows(quality.double_linked_postings(t)) == [(2,)]


def test_null_name_most_demanded_empties_cooccurrence(spark):
    extra = [(j, 8) for j in (1, 2, 3, 4, 6)]
    t = make_tables(spark, catalog=CATALOG + [(8, None)], links=LINKS + extra)
    assert rows(demand.top_demand_skills(t, k=1)) == [(None, 5)]
    assert rows(demand.skill_cooccurrence(t)) == []


def test_tied_anchor_takes_first_name(spark):
    t = make_tables(spark, links=[(1, 2), (1, 3), (2, 2), (2, 3), (3, 3), (3, 1), (4, 2), (4, 6)])
    assert rows(demand.top_demand_skills(t, k=2)) == [("r", 3), ("sql", 3)]
    assert rows(demand.skill_cooccurrence(t))[0][0] == "r"


def test_undated_posting_is_last_month(spark):
    postings = POSTINGS + [(8, DS, "Anywhere", "Full-time", None, None)]
    got = rows(trend.monthly_demand_trend(make_tables(spark, postings=postings)))
    assert got[-1] == (None, 1, 2, -1, -50.0)


def test_relative_change_rounds_exactly(spark):
    start = datetime(2023, 1, 1)
    postings = [(i, DS, "x", "y", None, start) for i in range(160)]
    postings += [(1000 + i, DS, "x", "y", None, start + timedelta(days=40)) for i in range(183)]
    got = rows(trend.monthly_demand_trend(make_tables(spark, postings=postings, links=[])))
    assert got[1][4] == 14.38


def test_three_ids_of_one_name_count_once(spark):
    catalog = [(1, "go"), (2, "go"), (3, "go")]
    t = make_tables(spark, catalog=catalog, links=[(1, 1), (1, 2), (1, 3)])
    assert rows(quality.double_linked_postings(t)) == [(1,)]


def test_role_variants(spark):
    postings = POSTINGS + [
        (10, "data scientist", None, None, None, None),
        (11, " Data Scientist ", None, None, None, None),
        (12, "Cloud Engineer", None, None, None, None),
    ]
    got = sorted(rows(quality.role_variants(make_tables(spark, postings=postings))))
    assert got == [(" Data Scientist ", "data scientist", 1), ("Data Scientist", "data scientist", 6), ("data scientist", "data scientist", 1)]
