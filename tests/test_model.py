"""The salary model learns pay that depends on skills and beats the mean on held-out postings."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

from hiresight.operators.model import salary_model_fit
from tests.fixture import make_tables, rows


def test_model_beats_mean_on_held_out_postings(spark):
    # made-up market: two skills add pay, the others add nothing
    rng = random.Random(3)
    catalog = [(i, f"skill{i}") for i in range(1, 9)]
    postings, links_ = [], []
    for job in range(1, 801):
        skills = rng.sample(range(1, 9), rng.randint(0, 4))
        pay = 70000 + 40000 * (1 in skills) + 25000 * (2 in skills) + rng.gauss(0, 4000)
        role = rng.choice(["Data Scientist", "Data Analyst"])
        pay += 10000 * (role == "Data Scientist")
        postings.append((job, role, "Anywhere", rng.choice(["Full-time", "Contractor"]), Decimal(f"{pay:.2f}"), datetime(2023, 1, 1)))
        links_ += [(job, s) for s in skills]
    t = make_tables(spark, postings=postings, catalog=catalog, links=links_, partitions=4)
    fit = {r[0]: r for r in rows(salary_model_fit(t))}
    test = fit["test"]
    assert fit["train"][1] + test[1] == 800
    assert 100 < test[1] < 260
    assert test[2] < 0.3 * test[5]
    assert test[4] > 0.9
