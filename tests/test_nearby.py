"""The nearest places against distances to all of them."""

import math
import random

from plateview.operators.nearby import nearest


def metres(a, b):
    (la, ga), (lb, gb) = ([math.radians(x) for x in p] for p in (a, b))
    chord = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ga - gb) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(min(1, chord))))


def test_equals_all_pairs(spark):
    rng, spots = random.Random(5), []
    spots += [(40.7 + rng.gauss(0, 0.02), -73.9 + rng.gauss(0, 0.02)) for _ in range(150)]
    spots += [(40.7 + rng.randint(0, 5) * 1e-5, -73.9) for _ in range(60)] + [(40.7123, -73.9456)] * 60
    # Far places, some of them next to each other across the date line and at a pole.
    spots += [(89.99, 10.0), (89.99, -170.0), (5.0, 179.999), (5.0, -179.999), (-40.0, 106.0), (1e-9, 1e-9)]
    rows = [(i, rng.choice("aab") if i % 50 else "rare", *spot) for i, spot in enumerate(spots)]
    rng.shuffle(rows)
    places = [r for r in rows if r[0] % 3 == 0]
    queries = [r for r in rows if r[0] % 3]
    make = lambda own: spark.createDataFrame(own, "id long, kind string, lat double, lng double")
    want = set()
    for i, kind, *spot in queries:
        near = sorted((metres(spot, p[2:]), p[0]) for p in places if p[1] == kind)[:4]
        want |= {(i, pos + 1, other, distance) for pos, (distance, other) in enumerate(near)}
    assert {tuple(r) for r in nearest(make(queries), make(places), 4).collect()} == want
    assert nearest(make(queries), make([]), 4).count() == 0


def test_far_places_are_left_out_before_sorting(spark):
    make = lambda first: spark.range(first, first + 9).selectExpr("id", "'a' AS kind", "40.7D AS lat", "-73.9D + id * 1e-4D AS lng")
    found = nearest(make(0), make(100), 3)
    assert "reach" in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 27
