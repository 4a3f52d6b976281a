"""Visits, repeated violations and grade periods against plain Python, on rows made up for the test."""

import datetime as dt
import random

from plateview.operators import visits
from plateview.schema import CLEAN_SCHEMA, HISTORY_FIELDS
from tests.compare import spark_rows

NEVER = dt.date(1900, 1, 1)


def made_up_rows():
    rng = random.Random(8)
    days = [None, NEVER, *(dt.date(2024, 1, 1) + dt.timedelta(days=9 * i) for i in range(7))]
    rows = []
    for _ in range(500):
        row = dict.fromkeys(CLEAN_SCHEMA.names)
        row |= {
            "camis": rng.choice([None, 1, 2, 3, 4]), "inspection_date": rng.choice(days), "grade_date": rng.choice(days),
            "inspection_type": rng.choice([None, "First", "Second"]), "action": rng.choice([None, "closed", "cited"]),
            "violation_code": rng.choice([None, "04L", "04l", "06C", "10F"]), "critical_flag": rng.choice([None, "Critical", "critical"]),
            "score": rng.choice([None, 0, 7, 30]), "grade": rng.choice([None, None, "A", "B"]),
        }
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def list_order(row):
    return [(row[f] is not None, row[f]) if row[f] is not None else (False, 0) for f in HISTORY_FIELDS]


def by_restaurant(rows):
    found = {}
    for row in sorted(rows, key=list_order, reverse=True):
        if row["camis"] is not None and row["inspection_date"] not in (None, NEVER):
            found.setdefault(row["camis"], []).append(row)
    return found


def test_equal_plain_python(spark):
    rows = made_up_rows()
    clean = spark.createDataFrame([tuple(r.values()) for r in rows], CLEAN_SCHEMA).repartition(5)
    repeats, periods, folded = set(), set(), {}
    for camis, own in by_restaurant(rows).items():
        days = sorted({r["inspection_date"] for r in own})
        cited = [{r["violation_code"] for r in own if r["inspection_date"] == d} - {None} for d in days]
        for code in set().union(*cited):
            again = [d for d, a, b in zip(days[1:], cited, cited[1:]) if code in a and code in b]
            if again:
                repeats.add((camis, code, len(again), again[-1].isoformat(), again[-1] == days[-1]))
        grades = [(d, next((r["grade"] for r in own if r["inspection_date"] == d and r["grade"]), None)) for d in days]
        grades = [g for g in grades if g[1]]
        begins = [g for i, g in enumerate(grades) if i == 0 or g[1] != grades[i - 1][1]]
        ends = [d.isoformat() for d, _ in begins[1:]] + [None]
        periods |= {(camis, d.isoformat(), end, grade) for (d, grade), end in zip(begins, ends)}
        for r in own:
            folded.setdefault((camis, r["inspection_date"].isoformat(), r["inspection_type"]), []).append(r)
    first = lambda own, field: next((r[field] for r in own if r[field] is not None), None)
    codes = lambda own, flags: len({r["violation_code"] for r in own if r["critical_flag"] in flags} - {None})
    want = {(*key, *(first(own, f) for f in ("action", "score", "grade")), codes(own, (None, "Critical", "critical")), codes(own, ("Critical",)))
            for key, own in folded.items()}
    assert repeats and set(spark_rows(visits.repeat_violations(clean))) == repeats
    assert set(spark_rows(visits.grade_periods(clean))) == periods
    assert set(spark_rows(visits.inspection_visits(clean))) == want
