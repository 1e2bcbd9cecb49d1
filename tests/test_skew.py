"""Skewed input checked against brute force: one skill name on a third of all links,
under two ids and with repeated links, and one role holding most postings.

The tables are made up for the test. Each result is recomputed here in plain Python
with exact decimals and compared row by row.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from hiresight.operators import demand, quality
from tests.compare import assert_same_rows
from tests.fixture import make_tables

HOT_ROLE = "Data Scientist"
ROLES = [HOT_ROLE] * 7 + ["Data Analyst", "Data Engineer", None]
SCHEDULES = ["Full-time"] * 5 + ["Part-time", "Contractor", None]
LOCATIONS = ["Anywhere", "Anywhere", "Berlin", "Lima", None]
CATALOG = [(1, "python"), (2, "sql"), (3, "r"), (4, "spark"), (5, "excel"), (6, "go"), (7, "python"), (8, None)]


def _tables_rows(seed: int = 7):
    rng = random.Random(seed)
    postings, links = [], []
    start = datetime(2023, 1, 1)
    for job_id in range(1, 601):
        salary = Decimal(rng.randrange(40_000_00, 250_000_00)) / 100 if rng.random() < 0.6 else None
        day = start + timedelta(days=rng.randrange(0, 365), hours=rng.randrange(24))
        postings.append((job_id, rng.choice(ROLES), rng.choice(LOCATIONS), rng.choice(SCHEDULES), salary, day))
        if job_id % 3 == 0:
            links.append((job_id, rng.choice([1, 7])))
            if job_id % 9 == 0:
                links.append((job_id, 1))
        for skill in rng.sample(range(2, 9), rng.randrange(0, 3)):
            links.append((job_id, skill))
    links += [(9999, 1), (3, 77)]
    return postings, links


@pytest.fixture(scope="module")
def data(spark):
    postings, links = _tables_rows()
    return postings, links, make_tables(spark, postings=postings, catalog=CATALOG, links=links, partitions=5)


def _names_per_posting(postings, links):
    name_of = dict(CATALOG)
    known = {p[0] for p in postings}
    names = defaultdict(set)
    for job_id, skill_id in links:
        if job_id in known and skill_id in name_of:
            names[job_id].add(name_of[skill_id])
    return names


def _whole(total: Decimal, n: int) -> int:
    return int((total / n).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def _pct(numer: int, denom: int) -> float:
    return float((Decimal(100 * numer) / Decimal(denom)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _median(values: list[Decimal]) -> float | None:
    if not values:
        return None
    xs = sorted(float(v) for v in values)
    pos = 0.5 * (len(xs) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


def test_hot_skill_holds_a_third_of_links(data):
    postings, links, _ = data
    hot = sum(1 for _, s in links if s in (1, 7))
    assert hot * 3 >= len(links) * 0.9


def test_schedule_mix_by_brute_force(data):
    postings, _, t = data
    counts = Counter((p[1], p[3]) for p in postings)
    totals = Counter(p[1] for p in postings)
    expected = [(r, s, c, totals[r], _pct(c, totals[r])) for (r, s), c in counts.items()]
    assert_same_rows(quality.schedule_mix_by_role(t).collect(), expected)


def test_skill_demand_growth_by_brute_force(data):
    postings, links, t = data
    names = _names_per_posting(postings, links)
    scoped = [p for p in postings if p[1] == HOT_ROLE]
    month = {p[0]: p[5].date().replace(day=1) for p in scoped}
    monthly = Counter(month.values())
    months = sorted(monthly)
    med = _median([Decimal(monthly[m]) for m in months])
    kept = [m for m in months if not (m in (months[0], months[-1]) and monthly[m] < 0.25 * med)]
    first, last = kept[0], kept[-1]
    per_name = defaultdict(lambda: [0, 0])
    for job_id, m in month.items():
        for name in names[job_id]:
            if m == first:
                per_name[name][0] += 1
            if m == last:
                per_name[name][1] += 1
    expected = [
        (name, first, a, last, b, b - a, None if a == 0 else float(
            (Decimal(100 * (b - a)) / Decimal(a)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)))
        for name, (a, b) in per_name.items()
    ]
    assert_same_rows(demand.skill_demand_growth(t).collect(), expected)


def test_location_demand_by_brute_force(data):
    postings, _, t = data
    scoped = [p for p in postings if p[1] == HOT_ROLE]
    groups = defaultdict(list)
    for p in scoped:
        groups[p[2]].append(p[4])
    expected = []
    for loc, salaries in groups.items():
        paid = [s for s in salaries if s is not None]
        expected.append(
            (loc, len(salaries), _pct(len(salaries), len(scoped)), len(paid),
             _whole(sum(paid, Decimal(0)), len(paid)) if paid else None,
             _pct(len(groups["Anywhere"]), len(scoped)))
        )
    expected.sort(key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert [tuple(r) for r in quality.location_demand(t).collect()] == expected


def test_double_linked_postings_by_brute_force(data):
    _, links, t = data
    name_of = dict(CATALOG)
    ids = defaultdict(set)
    for job_id, skill_id in links:
        if name_of.get(skill_id) is not None:
            ids[job_id, name_of[skill_id]].add(skill_id)
    expected = len({job_id for (job_id, _), found in ids.items() if len(found) > 1})
    assert [tuple(r) for r in quality.double_linked_postings(t).collect()] == [(expected,)]


def test_cooccurrence_by_brute_force(data):
    postings, links, t = data
    role = {p[0] for p in postings if p[1] == HOT_ROLE}
    names = {j: n for j, n in _names_per_posting(postings, links).items() if j in role}
    demand_of = Counter(name for found in names.values() for name in found)
    anchor = min(demand_of, key=lambda n: (-demand_of[n], n is None, n or ""))
    others = Counter(n for found in names.values() if anchor in found for n in found if n not in (anchor, None))
    expected = [(anchor, name, count) for name, count in others.items()]
    assert_same_rows(demand.skill_cooccurrence(t).collect(), expected)


def test_monthly_skill_share_by_brute_force(data):
    postings, links, t = data
    names = _names_per_posting(postings, links)
    scoped = [p for p in postings if p[1] == HOT_ROLE]
    month = {p[0]: p[5].date().replace(day=1) for p in scoped}
    totals = Counter(month.values())
    counts = Counter((month[j], n) for j in month for n in names[j])
    expected = [(m, n, c, totals[m], _pct(c, totals[m])) for (m, n), c in counts.items()]
    assert_same_rows(demand.monthly_skill_share(t).collect(), expected)
