"""Hand-computed results on the seven-posting fixture, with row order where it is defined."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from hiresight.operators import demand, links, quality, stacks, trend
from tests.fixture import make_tables, rows


@pytest.fixture(scope="module")
def t(spark):
    return make_tables(spark)


def test_duplicate_skill_names(t):
    assert rows(quality.duplicate_skill_names(t)) == [("ruby", 2)]


def test_duplicate_skill_ids_in_order(t):
    assert rows(quality.duplicate_skill_ids(t)) == [(4, "ruby"), (5, "ruby")]


def test_duplicate_links(t):
    assert rows(quality.duplicate_links(t)) == [(2, 2, 2)]


def test_double_linked_postings_ignores_role(t):
    assert rows(quality.double_linked_postings(t)) == [(2,)]


def test_shared_datasets_drop_orphans(t):
    assert links.posting_skill_pairs(t).count() == 10
    assert links.salaried_skill_links(t).count() == 10


def test_monthly_demand_trend(t):
    assert rows(trend.monthly_demand_trend(t)) == [
        (date(2022, 12, 1), 1, None, None, None),
        (date(2023, 1, 1), 3, 1, 2, 200.0),
        (date(2023, 3, 1), 2, 3, -1, -33.33),
    ]


def test_top_demand_skills(t):
    assert rows(demand.top_demand_skills(t)) == [
        ("python", 4), ("ruby", 2), ("sql", 2), ("elixir", 1), ("r", 1)
    ]


def test_skill_cooccurrence(t):
    assert rows(demand.skill_cooccurrence(t)) == [("python", "ruby", 2), ("python", "sql", 2), ("python", "r", 1)]


def test_dataset_profile(t):
    got = sorted(rows(quality.dataset_profile(t)))
    assert got == [
        ("Data Scientist", 6, 5, 83.33, date(2022, 12, 31), date(2023, 3, 10)),
        ("Senior Data Scientist", 1, 1, 100.0, date(2023, 2, 10), date(2023, 2, 10)),
    ]


def test_partial_months(t):
    assert [r[2] for r in rows(trend.partial_months(t))] == [False, False, False]
    assert rows(trend.partial_months(t, min_share=0.6)) == [
        (date(2022, 12, 1), 1, True), (date(2023, 1, 1), 3, False), (date(2023, 3, 1), 2, False)
    ]


def test_trend_summary(t):
    assert rows(trend.trend_summary(t)) == [(date(2022, 12, 1), date(2023, 3, 1), 100.0, 2.0, -33.33, 200.0)]
    assert rows(trend.trend_summary(t, min_share=0.6)) == [
        (date(2023, 1, 1), date(2023, 3, 1), -33.33, 2.5, -33.33, -33.33)
    ]


def test_demand_dedup_impact(t):
    got = sorted(rows(quality.demand_dedup_impact(t)))
    assert got == [
        ("elixir", 1, 1, 0, 4, 4),
        ("python", 4, 4, 0, 1, 1),
        ("r", 1, 1, 0, 4, 4),
        ("ruby", 3, 2, 1, 2, 2),
        ("sql", 3, 2, 1, 2, 2),
    ]


def test_cooccurrence_dedup_impact(t):
    assert rows(demand.cooccurrence_dedup_impact(t)) == [
        ("python", "ruby", 3, 2, 1), ("python", "sql", 3, 2, 1), ("python", "r", 1, 1, 0)
    ]


def test_skill_companion_rate(t):
    got = sorted(rows(demand.skill_companion_rate(t)))
    assert got == [
        ("elixir", 1, 0, 0.0), ("python", 4, 4, 100.0), ("r", 1, 1, 100.0), ("ruby", 2, 2, 100.0), ("sql", 2, 2, 100.0)
    ]


def test_duplicate_id_figures(t):
    assert rows(quality.duplicate_id_figures(t)) == [("ruby", 2, False)]


def test_canonical_skill_ids(t):
    got = sorted(rows(links.canonical_skill_ids(t)))
    assert got[3] == (4, "ruby", 4, False) and got[4] == (5, "ruby", 4, True)
    assert all(r[0] == r[2] for r in got if r[0] != 5)


def test_orphan_links(t):
    assert sorted(rows(quality.orphan_links(t))) == [("missing_both", 0, 0), ("missing_posting", 1, 1), ("missing_skill", 1, 1)]


def test_postings_without_skills(t):
    assert sorted(rows(quality.postings_without_skills(t))) == [
        ("Data Scientist", 6, 1, 1, 16.67), ("Senior Data Scientist", 1, 0, 0, 0.0)
    ]


def test_skill_pair_cooccurrence_all(t):
    got = sorted(rows(demand.skill_pair_cooccurrence_all(t)))
    assert got == [("python", "r", 1), ("python", "ruby", 2), ("python", "sql", 2), ("ruby", "sql", 1)]
    assert sorted(rows(demand.skill_pair_cooccurrence_all(t, min_postings=2))) == [("python", "ruby", 2), ("python", "sql", 2)]


def test_monthly_skill_demand_and_top(t):
    got = sorted(rows(demand.monthly_skill_demand(t)))
    assert (date(2023, 1, 1), "python", 3) in got and len(got) == 8
    assert rows(demand.monthly_top_skills(t).orderBy("month_posted", "demand_rank")) == [
        (date(2022, 12, 1), 1, "python", 1), (date(2022, 12, 1), 2, "ruby", 1), (date(2022, 12, 1), 3, "sql", 1),
        (date(2023, 1, 1), 1, "python", 3), (date(2023, 1, 1), 2, "r", 1), (date(2023, 1, 1), 3, "ruby", 1),
        (date(2023, 3, 1), 1, "elixir", 1),
    ]


def test_posting_skill_counts(t):
    assert rows(demand.posting_skill_counts(t)) == [(0, 1), (1, 1), (2, 3), (3, 1)]


def test_skill_demand_share(t):
    got = dict((r[0], r[2]) for r in rows(demand.skill_demand_share(t)))
    assert got == {"python": 66.67, "sql": 33.33, "ruby": 33.33, "r": 16.67, "elixir": 16.67}


def test_remote_demand_trend(t):
    assert rows(trend.remote_demand_trend(t)) == [
        (date(2022, 12, 1), 1, 1, 100.0), (date(2023, 1, 1), 3, 2, 66.67), (date(2023, 3, 1), 2, 1, 50.0)
    ]


def test_monthly_salary_trend(t):
    assert rows(trend.monthly_salary_trend(t)) == [
        (date(2022, 12, 1), 1, 100001, 100000.5),
        (date(2023, 1, 1), 2, 90001, pytest.approx(90000.7)),
        (date(2023, 3, 1), 2, 275000, 275000.0),
    ]


def test_anchored_cooccurrence(t):
    assert rows(demand.skill_cooccurrence_anchored(t, "ruby")) == [("ruby", "python", 2), ("ruby", "sql", 1)]
    assert rows(demand.skill_cooccurrence_anchored(t, "Ruby")) == []
    assert rows(demand.skill_cooccurrence_anchored(t, None)) == []


def test_skill_stacks(t):
    got = sorted(rows(stacks.skill_stacks(t)))
    assert got == [
        ("elixir", "elixir", 1), ("python", "python", 4), ("r", "python", 4), ("ruby", "python", 4), ("sql", "python", 4)
    ]


def test_skill_demand_growth_without_partial_months(t):
    assert rows(demand.skill_demand_growth(t)) == [
        ("elixir", date(2022, 12, 1), 0, date(2023, 3, 1), 1, 1, None),
        ("python", date(2022, 12, 1), 1, date(2023, 3, 1), 0, -1, -100.0),
        ("ruby", date(2022, 12, 1), 1, date(2023, 3, 1), 0, -1, -100.0),
        ("sql", date(2022, 12, 1), 1, date(2023, 3, 1), 0, -1, -100.0),
    ]


def test_skill_demand_growth_skips_partial_first_month(t):
    # December holds one posting, under 0.6 of the median monthly count of two.
    assert rows(demand.skill_demand_growth(t, min_share=0.6)) == [
        ("elixir", date(2023, 1, 1), 0, date(2023, 3, 1), 1, 1, None),
        ("r", date(2023, 1, 1), 1, date(2023, 3, 1), 0, -1, -100.0),
        ("ruby", date(2023, 1, 1), 1, date(2023, 3, 1), 0, -1, -100.0),
        ("sql", date(2023, 1, 1), 1, date(2023, 3, 1), 0, -1, -100.0),
        ("python", date(2023, 1, 1), 3, date(2023, 3, 1), 0, -3, -100.0),
    ]


def test_schedule_mix_by_role(t):
    got = sorted(rows(quality.schedule_mix_by_role(t)), key=lambda r: (r[0], r[1] or ""))
    assert got == [
        ("Data Scientist", None, 1, 6, 16.67),
        ("Data Scientist", "Contractor", 1, 6, 16.67),
        ("Data Scientist", "Full-time", 4, 6, 66.67),
        ("Senior Data Scientist", "Full-time", 1, 1, 100.0),
    ]


def test_monthly_skill_share(t):
    # In-scope postings: one in December, three in January (2, 3, 4), two in March (5
    # without skills, 6); the share divides by all of them.
    got = sorted(rows(demand.monthly_skill_share(t)), key=lambda r: (r[0], r[1]))
    assert got == [
        (date(2022, 12, 1), "python", 1, 1, 100.0),
        (date(2022, 12, 1), "ruby", 1, 1, 100.0),
        (date(2022, 12, 1), "sql", 1, 1, 100.0),
        (date(2023, 1, 1), "python", 3, 3, 100.0),
        (date(2023, 1, 1), "r", 1, 3, 33.33),
        (date(2023, 1, 1), "ruby", 1, 3, 33.33),
        (date(2023, 1, 1), "sql", 1, 3, 33.33),
        (date(2023, 3, 1), "elixir", 1, 2, 50.0),
    ]


def test_location_demand(t):
    # Six in-scope postings: four remote (4 unsalaried), one in Madrid, one without a
    # location; posting 7 belongs to another role.
    assert rows(quality.location_demand(t)) == [
        ("Anywhere", 4, 66.67, 3, 166667, 66.67),
        ("Madrid", 1, 16.67, 1, 80000, 66.67),
        (None, 1, 16.67, 1, 250000, 66.67),
    ]
