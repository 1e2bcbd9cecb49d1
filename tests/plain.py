"""The three tables as plain Python lists, to compute expected results without Spark."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from functools import cached_property
from fractions import Fraction

import pyarrow.parquet as pq

ROLE = "Data Scientist"


def half_up(value: Fraction, places: int = 0) -> Fraction:
    """``value`` rounded to ``places``, halves away from zero."""
    scaled = abs(value) * 10**places
    whole = (2 * scaled.numerator + scaled.denominator) // (2 * scaled.denominator)
    return Fraction(whole if value >= 0 else -whole, 10**places)


def pct(part: int, whole: int) -> float:
    return float(half_up(Fraction(100 * part, whole), 2))


def mean(values) -> int:
    values = list(values)
    return int(half_up(sum(map(Fraction, values)) / len(values)))


def quartiles(values) -> list[float]:
    ordered, found = sorted(map(float, values)), []
    for share in (0.25, 0.5, 0.75):
        at = share * (len(ordered) - 1)
        low = int(at)
        high = min(low + 1, len(ordered) - 1)
        found.append(ordered[low] + (ordered[high] - ordered[low]) * (at - low))
    return found


def name_order(name: str | None):
    """Binary order of the stored text, null last."""
    return (name is None, (name or "").encode())


class PlainTables:
    """Rows of a folder's tables as dicts, and the links that reach both other tables."""

    def __init__(self, folder: str):
        self.postings, self.catalog, self.raw_links = (
            pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            for name in ("job_postings_fact", "skills_dim", "skills_job_dim")
        )

    @cached_property
    def links(self) -> list[tuple]:
        """``posting, skill_id, name`` of every link with a posting and a skill."""
        by_job, by_skill = defaultdict(list), defaultdict(list)
        for p in self.postings:
            by_job[p["job_id"]].append(p)
        for s in self.catalog:
            by_skill[s["skill_id"]].append(s)
        return [
            (p, s["skill_id"], s["skills"])
            for link in self.raw_links
            for p in by_job.get(link["job_id"], [])
            for s in by_skill.get(link["skill_id"], [])
        ]

    @cached_property
    def scoped(self) -> list[tuple]:
        return [link for link in self.links if link[0]["job_title_short"] == ROLE]

    @cached_property
    def salaried(self) -> list[tuple]:
        return [link for link in self.scoped if link[0]["salary_year_avg"] is not None]

    @cached_property
    def skill_sets(self) -> dict[int, frozenset]:
        """Names without null of every in-scope posting that has one."""
        found = defaultdict(set)
        for p, _, name in self.scoped:
            if name is not None:
                found[p["job_id"]].add(name)
        return {job: frozenset(names) for job, names in found.items()}

    @cached_property
    def lowest_id(self) -> dict[int, int]:
        """The lowest id that carries the same name, for every catalogue id."""
        lowest = {}
        for s in self.catalog:
            lowest[s["skills"]] = min(s["skill_id"], lowest.get(s["skills"], s["skill_id"]))
        return {s["skill_id"]: s["skill_id"] if s["skills"] is None else lowest[s["skills"]] for s in self.catalog}


def day_of(posting: dict) -> date | None:
    return posting["job_posted_date"] and posting["job_posted_date"].date()


def month_of(posting: dict) -> date | None:
    return posting["job_posted_date"] and day_of(posting).replace(day=1)
