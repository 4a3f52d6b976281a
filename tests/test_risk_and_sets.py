"""Violations cited together and the risk of visits, on rows made up for the test."""

import datetime as dt
import itertools
import math
import random
from collections import Counter

import pytest

from plateview.operators import risk, visits
from plateview.plans import jobs
from plateview.schema import CLEAN_SCHEMA

VISITS = "camis long, inspection_date date, inspection_type string, critical_violations long"
CUTOFF = dt.date(2025, 1, 1)


def test_sets_equal_all_combinations(spark):
    rng, rows, baskets = random.Random(2), [], []
    for camis in range(100):
        own = {c for c in ("02B", "02b", "04L", "06C", "10F") if rng.random() < (0.7 if c < "04" else 0.3)}
        baskets += [own] if own else []
        for code in [*own, None, *own]:
            rows.append(dict.fromkeys(CLEAN_SCHEMA.names) | {"camis": camis, "inspection_date": CUTOFF, "violation_code": code})
    clean = spark.createDataFrame([tuple(r.values()) for r in rows], CLEAN_SCHEMA)
    counts = Counter(s for own in baskets for n in range(1, 6) for s in itertools.combinations(sorted(own), n))
    # The share of one of the sets, which so is exactly enough.
    least = sorted(counts.values())[len(counts) // 2]
    total = len(baskets)
    found = {tuple(r.codes): (r.visits, r.share, r.lift) for r in visits.violations_together(clean, least / total).collect()}
    assert found.keys() == {s for s, n in counts.items() if n >= least}
    for codes, (n, share, lift) in found.items():
        alone = math.prod(counts[c,] / total for c in codes)
        assert (n, share) == (counts[codes], n / total) and lift == pytest.approx(share / alone)


def test_no_visits(spark):
    assert visits.violations_together(spark.createDataFrame([], CLEAN_SCHEMA), 0.01).count() == 0
    assert risk.visit_risk(spark.createDataFrame([], VISITS), CUTOFF).count() == 0


def test_history_counts_and_later_visits_do_not(spark):
    def table(later):
        rows = [(i, CUTOFF + dt.timedelta(days=30 * k), "cycle", (i % 2 if k < 0 else later)) for i in range(40) for k in range(-5, 3)]
        return spark.createDataFrame([*rows, (99, CUTOFF, None, 1)], VISITS)

    found = {(r.camis, r.inspection_date): r.risk for r in risk.visit_risk(table(0), CUTOFF).collect()}
    assert len(found) == 40 * 3 + 1 and all(0 < x < 1 for x in found.values())
    assert all((x > 0.5) == (camis % 2 == 1) for (camis, _), x in found.items() if camis != 99)
    assert found == {(r.camis, r.inspection_date): r.risk for r in risk.visit_risk(table(7), CUTOFF).collect()}


def test_no_worse_than_the_overall_share(spark, sf001):
    rows = jobs.visit_risk(spark, sf001).collect()
    past = [r.critical_violations > 0 for r in jobs.inspection_visits(spark, sf001).where("inspection_date < '2026-07-01'").collect()]
    share = sum(past) / len(past)
    loss = lambda p: -sum(math.log(p(r) if r.critical else 1 - p(r)) for r in rows) / len(rows)
    assert rows and loss(lambda r: r.risk) <= 1.02 * loss(lambda r: share)
