"""Properties over random small tables: what deduplication and partitioning must not change."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hiresight.operators import demand, links
from tests.compare import assert_same_rows
from tests.fixture import make_tables, rows

NAMES = ["a", "b", "c", "d", None]

catalogs = st.lists(st.sampled_from(NAMES), min_size=1, max_size=6).map(lambda ns: [(i + 1, n) for i, n in enumerate(ns)])
postings = st.lists(
    st.tuples(
        st.sampled_from(["Data Scientist", "Data Analyst"]),
        st.one_of(st.none(), st.integers(50000, 200000)),
        st.one_of(st.none(), st.integers(0, 400)),
    ),
    min_size=1,
    max_size=12,
).map(
    lambda ps: [
        (i + 1, role, "Anywhere", "Full-time", None if pay_ is None else Decimal(pay_),
         None if day is None else datetime(2023, 1, 1) + __import__("datetime").timedelta(days=day))
        for i, (role, pay_, day) in enumerate(ps)
    ]
)
link_lists = st.lists(st.tuples(st.integers(1, 13), st.integers(1, 7)), max_size=30)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(postings, catalogs, link_lists)
def test_repeating_links_changes_no_demand(spark, ps, cs, ls):
    base = make_tables(spark, postings=ps, catalog=cs, links=ls)
    doubled = make_tables(spark, postings=ps, catalog=cs, links=ls + ls, partitions=3)
    assert_same_rows(demand.skill_demand(doubled).collect(), demand.skill_demand(base).collect())
    assert_same_rows(demand.skill_cooccurrence(doubled).collect(), demand.skill_cooccurrence(base).collect())


@SETTINGS
@given(postings, catalogs, link_lists)
def test_pair_counts_bounded_by_demand(spark, ps, cs, ls):
    t = make_tables(spark, postings=ps, catalog=cs, links=ls)
    need = dict(rows(demand.skill_demand(t)))
    for a, b, n in rows(demand.skill_pair_cooccurrence_all(t)):
        assert a < b and n <= min(need[a], need[b])
    for a, b, n in rows(demand.skill_cooccurrence(t)):
        assert n <= min(need[a], need[b])
