"""List requests counted by their arguments, answered as a stream, and grades compared between versions."""

import datetime as dt

from pyspark.sql import functions as F

from plateview.operators import bulk
from plateview.operators.profiles import fold_profiles
from plateview.plans import api, jobs
from tests.compare import spark_rows

CUTOFF = "2026-07-01 00:00:00"


def test_hot_keys_equal_the_uncapped_list(spark, odd):
    rows = jobs.request_hot_keys(spark, odd).collect()
    assert sum(r["requests"] for r in rows) == jobs.list_requests(spark, odd).count()
    assert len({r[:4] for r in rows}) == len(rows)
    profiles, neighborhoods = jobs.stored_profiles(spark, odd).cache(), jobs.neighborhoods(spark, odd)
    for r in sorted(rows, key=lambda r: (r["search"] is not None, str(r[:4])))[::4]:
        # An empty search is one of white space only, which the list takes as typed.
        search = " " if r["search"] == "" else r["search"]
        assert r["results"] == api.select_restaurants(profiles, neighborhoods, *r[:3], search, limit=None).count(), r
    profiles.unpersist()


def test_answers_are_the_same_when_ids_are_searched_in_ranges(spark, sf0001, monkeypatch):
    profiles, neighborhoods = jobs.stored_profiles(spark, sf0001), jobs.neighborhoods(spark, sf0001)
    answer = lambda: spark_rows(bulk.answer_list_requests(jobs.list_requests(spark, sf0001), profiles, neighborhoods, True, 5))
    whole, in_ranges = answer(), bulk.id_ranges(profiles, 10)
    assert len(in_ranges) > 1 and sum(profiles.where(r).count() for r in in_ranges) == profiles.count()
    monkeypatch.setattr(bulk, "id_ranges", lambda *_: in_ranges)
    assert whole and answer() == whole
