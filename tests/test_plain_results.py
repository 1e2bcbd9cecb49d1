"""Results compared with plain Python over the small tables and their odd copy."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest

from hiresight.plans import jobs
from tests.compare import assert_same_rows
from tests.plain import ROLE, PlainTables, day_of, half_up, mean, month_of, name_order, pct, quartiles


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def plain(folder):
    return PlainTables(folder)


def repeated_names(t: PlainTables) -> dict:
    return {name: n for name, n in Counter(s["skills"] for s in t.catalog).items() if n > 1}


def duplicate_skill_names(t):
    return list(repeated_names(t).items())


def duplicate_skill_ids(t):
    return [(s["skill_id"], s["skills"]) for s in t.catalog if s["skills"] is not None and s["skills"] in repeated_names(t)]


def duplicate_links(t):
    copies = Counter((link["job_id"], link["skill_id"]) for link in t.raw_links)
    return [(*pair, n) for pair, n in copies.items() if n > 1]


def change_by_month(counts: Counter) -> list[tuple]:
    found, previous = [], None
    for month in sorted(counts, key=lambda m: (m is None, m or 0)):
        now = counts[month]
        found.append((month, now, previous, previous and now - previous, previous and pct(now - previous, previous)))
        previous = now
    return found


def monthly_demand_trend(t):
    return change_by_month(Counter(month_of(p) for p in t.postings if p["job_title_short"] == ROLE))


def monthly_demand_by_role(t):
    by_role = defaultdict(Counter)
    for p in t.postings:
        by_role[p["job_title_short"]][month_of(p)] += 1
    return [(role, *row) for role, counts in by_role.items() for row in change_by_month(counts)]


def posting_skill_pairs(t):
    return list({(p["job_id"], name) for p, _, name in t.scoped})


def salaried_skill_links(t):
    return [(p["job_id"], skill, name, p["salary_year_avg"]) for p, skill, name in t.salaried]


def most_asked(pairs, k: int = 5) -> list[tuple]:
    counts = Counter(name for _, name in pairs)
    return sorted(counts.items(), key=lambda row: (-row[1], name_order(row[0])))[:k]


def top_demand_skills(t):
    return most_asked(posting_skill_pairs(t))


def top_demand_skills_by_role(t):
    by_role = defaultdict(set)
    for p, _, name in t.links:
        if p["job_title_short"] is not None:
            by_role[p["job_title_short"]].add((p["job_id"], name))
    return [
        (role, rank, name, n) for role, pairs in by_role.items() for rank, (name, n) in enumerate(most_asked(pairs), 1)
    ]


def cooccurrence_dedup_impact(t):
    anchor = top_demand_skills(t)[0][0]
    by_job = defaultdict(Counter)
    for p, _, name in t.scoped:
        by_job[p["job_id"]][name] += 1
    raw, once = Counter(), Counter()
    for names in by_job.values():
        for name in names:
            if anchor in names and name not in (anchor, None):
                raw[name] += names[anchor] * names[name]
                once[name] += 1
    return [(anchor, name, raw[name], once[name], raw[name] - once[name]) for name in once]


def best_paid(t) -> list[dict]:
    remote = [
        p
        for p in t.postings
        if p["job_title_short"] == ROLE and p["job_location"] == "Anywhere" and p["salary_year_avg"] is not None
    ]
    return sorted(remote, key=lambda p: (-p["salary_year_avg"], p["job_id"]))[:10]


def top_paying_posting_skills_dedup(t):
    chosen = {p["job_id"] for p in best_paid(t)}
    return list({(p["job_id"], ROLE, mean([p["salary_year_avg"]]), n) for p, _, n in t.salaried if p["job_id"] in chosen})


def top_paying_skill_coverage(t):
    found = []
    for p in best_paid(t):
        names = sorted(t.skill_sets.get(p["job_id"], ()), key=name_order)
        found.append((p["job_id"], mean([p["salary_year_avg"]]), len(names), ",".join(names)))
    return found


def best_means(salaries: dict) -> list[tuple]:
    means = [(name, mean(values)) for name, values in salaries.items()]
    return sorted(means, key=lambda row: (-row[1], name_order(row[0])))[:20]


def avg_salary_by_skill(t):
    salaries = defaultdict(list)
    for p, _, name in t.salaried:
        salaries[name].append(p["salary_year_avg"])
    return best_means(salaries)


def avg_salary_by_skill_dedup(t):
    salaries = defaultdict(list)
    for _, name, salary in {(p["job_id"], name, p["salary_year_avg"]) for p, _, name in t.salaried}:
        salaries[name].append(salary)
    return best_means(salaries)


def salaries_by_id(t, folded: bool) -> dict:
    found = defaultdict(list)
    if folded:
        once = {(p["job_id"], t.lowest_id[skill], name, p["salary_year_avg"]) for p, skill, name in t.salaried}
    else:
        once = [(p["job_id"], skill, name, p["salary_year_avg"]) for p, skill, name in t.salaried]
    for _, skill, name, salary in once:
        found[skill, name].append(salary)
    return found


def spread(t, folded: bool) -> list[tuple]:
    return [(*key, len(v), *quartiles(v)) for key, v in salaries_by_id(t, folded).items() if len(v) > 50]


def most_paid(t, folded: bool) -> list[tuple]:
    found = [(*key, len(v), mean(v)) for key, v in salaries_by_id(t, folded).items() if len(v) > 10]
    return sorted(found, key=lambda row: (-row[2], -row[3], row[0]))[:20]


def wide_postings(t):
    names = defaultdict(set)
    for p, _, name in t.links:
        if name is not None:
            names[p["job_id"]].add(name)
    kept = ("job_id", "job_title_short", "job_location", "job_schedule_type", "salary_year_avg")
    return [
        (*(p[c] for c in kept), day_of(p), month_of(p), sorted(names[p["job_id"]], key=name_order)) for p in t.postings
    ]


def opening_row(postings: list[dict]) -> tuple:
    first, days = postings[0], [day_of(p) for p in postings]
    boards = {p["job_via"] for p in postings} - {None}
    texts = (first["company_name"], first["job_title"], first["job_location"])
    return (first["job_id"], *texts, len(postings), len(boards), days[0], days[-1])


def walked_openings(t) -> list[list[dict]]:
    """A walk over the postings of each advert in order of time."""
    adverts, found = defaultdict(list), []
    for p in t.postings:
        key = (p["company_name"], p["job_title"], p["job_location"])
        if None in key or p["job_posted_date"] is None:
            found.append([p])
        else:
            adverts[key].append(p)
    for postings in adverts.values():
        postings.sort(key=lambda p: (p["job_posted_date"], p["job_id"]))
        found.append(postings[:1])
        for before, p in zip(postings, postings[1:]):
            if (day_of(p) - day_of(before)).days > 30:
                found.append([])
            found[-1].append(p)
    return found


def job_openings(t):
    return [opening_row(postings) for postings in walked_openings(t)]


def hard_to_fill_skills(t):
    latest = max(day_of(p) for p in t.postings if p["job_posted_date"])
    openings, again = Counter(), Counter()
    for postings in walked_openings(t):
        first, last = day_of(postings[0]), day_of(postings[-1])
        if postings[0]["job_title_short"] == ROLE and first and (latest - first).days >= 30:
            for name in t.skill_sets.get(postings[0]["job_id"], ()):
                openings[name] += 1
                again[name] += last > first
    return [(name, n, again[name], pct(again[name], n)) for name, n in openings.items() if n > 10]


def employer_profiles(t):
    opening = {p["job_id"]: postings[0]["job_id"] for postings in walked_openings(t) for p in postings}
    employers, found = defaultdict(list), []
    for p in t.postings:
        if p["job_title_short"] == ROLE and p["company_name"] is not None:
            employers[p["company_name"]].append(p)
    for name, postings in employers.items():
        salaries = [p["salary_year_avg"] for p in postings if p["salary_year_avg"] is not None]
        skills = Counter(skill for p in postings for skill in t.skill_sets.get(p["job_id"], ()))
        top = sorted(skills, key=lambda skill: (-skills[skill], skill.encode()))[:5]
        remote = sum(p["job_location"] == "Anywhere" for p in postings)
        openings = len({opening[p["job_id"]] for p in postings})
        median = quartiles(salaries)[1] if salaries else None
        found.append((name, len(postings), openings, remote, len(salaries), median, top))
    return found


def scrape_gaps(t):
    boards, found = defaultdict(Counter), []
    for p in t.postings:
        if p["job_via"] is not None and p["job_posted_date"] is not None:
            boards[p["job_via"]][day_of(p)] += 1
    first, last = min(min(c) for c in boards.values()), max(max(c) for c in boards.values())
    for board, counts in boards.items():
        usual, gap = quartiles(counts.values())[1], []
        for day in (first + timedelta(n) for n in range((last - first).days + 2)):
            if usual > 10 and day <= last and counts[day] < 0.25 * usual:
                gap.append(day)
            elif gap:
                n = sum(counts[d] for d in gap)
                found.append((board, gap[0], gap[-1], len(gap), n, len(gap) * usual - n))
                gap = []
    return found


def frequent_skill_sets(t):
    """Sets grown by one name at a time from the postings that carry them."""
    carriers = defaultdict(set)
    for job, names in t.skill_sets.items():
        for name in names:
            carriers[name].add(job)
    least = max(11, -(-len(t.skill_sets) // 1000))
    names, found = sorted(carriers, key=name_order), []

    def grow(chosen: list, jobs_with_all: set, start: int) -> None:
        for i in range(start, len(names)):
            both = jobs_with_all & carriers[names[i]]
            if len(both) >= least:
                if len(chosen) >= 2:
                    found.append(([*chosen, names[i]], len(chosen) + 1, len(both)))
                grow([*chosen, names[i]], both, i + 1)

    grow([], set(t.skill_sets), 0)
    return found


def skill_learning_path(t, k: int = 20):
    demand = Counter(name for names in t.skill_sets.values() for name in names)
    known, found, covered = set(), [], 0
    while len(found) < k and len(known) < len(demand):
        gains = Counter(next(iter(names - known)) for names in t.skill_sets.values() if len(names - known) == 1)
        name = min(demand.keys() - known, key=lambda n: (-gains[n], -demand[n], n.encode()))
        known.add(name)
        covered += gains[name]
        found.append((len(found) + 1, name, gains[name], covered, pct(covered, len(t.skill_sets))))
    return found


def skill_pay_effects(t):
    """A dense least-squares solution; the penalty is one more row for each factor."""
    pay = {p["job_id"]: float(p["salary_year_avg"]) for p, _, name in t.salaried if name is not None}
    counts = Counter(name for job in pay for name in t.skill_sets[job])
    factors = sorted((name for name, n in counts.items() if n > 10), key=name_order)
    rows = [[1.0, *(float(name in t.skill_sets[job]) for name in factors)] for job in pay]
    penalty = np.hstack([np.zeros((len(factors), 1)), np.eye(len(factors))])
    solution = np.linalg.lstsq(np.vstack([np.array(rows), penalty]), np.array([*pay.values()] + [0.0] * len(factors)))[0]
    return [(name, counts[name], effect) for name, effect in zip(factors, solution[1:])]


def role_moves(t):
    sets, counts = defaultdict(set), defaultdict(Counter)
    for p, _, name in t.links:
        if name is not None and p["job_title_short"] is not None:
            sets[p["job_title_short"], p["job_id"]].add(name)
    for (role, _), names in sets.items():
        counts[role].update(names)
    sizes = Counter(role for role, _ in sets)
    share = {role: {name: Fraction(n, sizes[role]) for name, n in c.items()} for role, c in counts.items()}
    found = []
    for a, b in permutations(share, 2):
        rise = {name: part - share[a].get(name, 0) for name, part in share[b].items()}
        carried = sum(min(part, share[a].get(name, 0)) for name, part in share[b].items()) / sum(share[b].values())
        add = sorted((name for name in rise if rise[name] > 0), key=lambda name: (-rise[name], name.encode()))
        found.append((a, b, float(half_up(100 * carried, 2)), add[:5]))
    return found


CASES = {
    jobs.role_moves: role_moves,
    jobs.wide_postings: wide_postings,
    jobs.job_openings: job_openings,
    jobs.hard_to_fill_skills: hard_to_fill_skills,
    jobs.employer_profiles: employer_profiles,
    jobs.scrape_gaps: scrape_gaps,
    jobs.frequent_skill_sets: frequent_skill_sets,
    jobs.skill_learning_path: skill_learning_path,
    jobs.skill_pay_effects: skill_pay_effects,
    jobs.dq_duplicate_skill_names: duplicate_skill_names,
    jobs.dq_duplicate_skill_ids: duplicate_skill_ids,
    jobs.dq_duplicate_links: duplicate_links,
    jobs.dq_duplicate_links_stream: duplicate_links,
    jobs.monthly_demand_trend: monthly_demand_trend,
    jobs.monthly_demand_by_role: monthly_demand_by_role,
    jobs.posting_skill_pairs: posting_skill_pairs,
    jobs.salaried_skill_links: salaried_skill_links,
    jobs.top_demand_skills: top_demand_skills,
    jobs.top_demand_skills_by_role: top_demand_skills_by_role,
    jobs.cooccurrence_dedup_impact: cooccurrence_dedup_impact,
    jobs.top_paying_posting_skills_dedup: top_paying_posting_skills_dedup,
    jobs.top_paying_skill_coverage: top_paying_skill_coverage,
    jobs.avg_salary_by_skill: avg_salary_by_skill,
    jobs.avg_salary_by_skill_dedup: avg_salary_by_skill_dedup,
    jobs.salary_distribution_by_skill: lambda t: spread(t, folded=False),
    jobs.salary_distribution_by_skill_dedup: lambda t: spread(t, folded=True),
    jobs.optimal_skills: lambda t: most_paid(t, folded=False),
    jobs.optimal_skills_dedup: lambda t: most_paid(t, folded=True),
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_matches_plain_python(spark, folder, plain, job):
    assert_same_rows(job(spark, folder).collect(), CASES[job](plain))
