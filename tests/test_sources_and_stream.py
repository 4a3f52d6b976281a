"""Stored documents, JSON lookup and export, streaming upserts and query plans."""

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plateview.operators import cleaning, geo
from plateview.plans import api, jobs
from plateview.schema import DOCUMENT_SCHEMA, PROFILE_COLUMNS
from plateview.sources.documents import read_stored_documents
from plateview.sources.neighborhoods import read_neighborhoods
from tests.compare import spark_rows

NAN = float("nan")


def test_nullify_missing_tokens_and_nan(spark):
    rows = [("a", "NaN", ' {"$numberDouble": "NaN"} ', "", "xNaNx", NAN, 0.0)]
    df = spark.createDataFrame(rows, "_id string, t1 string, t2 string, t3 string, t4 string, d1 double, d2 double")
    out = cleaning.nullify_missing(df).first()
    assert (out["t1"], out["t2"], out["t3"], out["t4"]) == (None, None, None, "xNaNx")
    assert out["d1"] is None and out["d2"] == 0.0
    again = cleaning.nullify_missing(cleaning.nullify_missing(df))
    assert spark_rows(again) == spark_rows(cleaning.nullify_missing(df))


def test_zipcode_text_digits(spark):
    rows = [("a", 11201.0, 7185551234.0, 12.0), ("b", NAN, None, NAN), ("c", 11201.5, 1e10, 3.7)]
    df = spark.createDataFrame(rows, "_id string, zipcode double, phone double, score double")
    got = {r["_id"]: (r["zipcode_text"], r["phone_text"], r["score_int"])
           for r in cleaning.zipcode_text(df).collect()}
    assert got == {"a": ("11201", "7185551234", 12), "b": (None, None, None),
                   "c": ("11201.5", "10000000000", 3)}


def test_coordinates_from_aliases_and_geojson(spark):
    # Column names differing only in case are told apart by position.
    df = spark.createDataFrame(
        [("a", 1.0, NAN, None, 5.0), ("b", None, 2.0, 3.0, None), ("c", 0.0, None, None, None)],
        "_id string, lat double, LAT double, latitude double, lng double",
    )
    got = {r["_id"]: (r["lat"], r["lng"]) for r in cleaning.resolve_coordinates(df).collect()}
    assert got == {"a": (1.0, 5.0), "b": (2.0, None), "c": (0.0, None)}

    docs = spark.createDataFrame(
        [("a", 1, 0.0, 40.1, None, None, {"type": "Point", "coordinates": [-73.9, 40.7]}),
         ("b", 2, None, None, 40.2, -73.8, None),
         ("c", 3, 0.0, 0.0, None, None, None)],
        "_id string, camis bigint, lat double, lng double, latitude double, longitude double, "
        "location struct<type:string,coordinates:array<double>>",
    )
    got = {r["_id"]: (r["lat"], r["lng"]) for r in geo.valid_markers(docs).collect()}
    assert got == {"a": (40.7, 40.1), "b": (40.2, -73.8)}


def test_stored_documents_become_clean_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Invented documents, made up for the test, in the three coordinate layouts.
    docs = [
        {"_id": "1", "camis": 7, "dba": "Kiosk", "boro": " queens ", "zipcode": 11354.0,
         "phone": 7185550102.0, "score": 12.0, "grade": "NaN", "inspection_date": "05-03-2024",
         "grade_date": '{"$numberDouble": "NaN"}', "lat": None, "lng": None, "latitude": 40.7,
         "longitude": -73.8, "location": None, "nta": "QN22"},
        {"_id": "2", "camis": 7, "dba": "Kiosk", "boro": "Queens", "zipcode": NAN, "phone": None,
         "score": NAN, "grade": "a", "inspection_date": "31-02-2024", "grade_date": "01-01-1900",
         "lat": None, "lng": None, "latitude": NAN, "longitude": None,
         "location": {"type": "Point", "coordinates": [-73.5, 40.5]}, "nta": ""},
    ]
    schema = pa.schema([(f.name, pa.string()) for f in DOCUMENT_SCHEMA.fields])
    table = pa.Table.from_pylist(
        [{k: d.get(k) for k in schema.names} for d in docs],
        schema=pa.schema([
            pa.field(f.name, {
                "bigint": pa.int64(), "double": pa.float64(), "string": pa.string(),
            }.get(f.dataType.simpleString(), pa.struct([("type", pa.string()),
                                                        ("coordinates", pa.list_(pa.float64()))])))
            for f in DOCUMENT_SCHEMA.fields
        ]),
    )
    pq.write_table(table, os.path.join(folder, "docs.parquet"))
    rows = {r["zipcode"]: r for r in read_stored_documents(spark, folder).collect()}
    first, second = rows["11354"], rows[None]
    assert first["boro"] == "QUEENS" and first["phone"] == "7185550102" and first["score"] == 12
    assert first["grade"] is None and first["grade_date"] is None
    assert (first["latitude"], first["longitude"]) == (40.7, -73.8)
    assert second["grade"] == "A" and second["inspection_date"] is None
    assert str(second["grade_date"]) == "1900-01-01"
    assert (second["latitude"], second["longitude"]) == (40.5, -73.5) and second["nta"] is None


def test_neighborhood_json_object(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "nbh.json")
    entries = {"QN51": "Merrow Hill", "BK09": "Brooklyn Docks-Tanner Rise", "MN27": "Chinaberry"}
    with open(path, "w", encoding="utf-8") as f:
        json.dump(entries, f, indent=4)
    got = {r["code"]: r["name"] for r in read_neighborhoods(spark, path).collect()}
    assert got == entries


def test_result_json_keeps_nulls_and_day_first_dates(spark, sf0001):
    rows = jobs.export_results_json(spark, sf0001).collect()
    assert rows
    record = json.loads(rows[0]["json"])
    assert list(record) == PROFILE_COLUMNS
    assert record["camis"] == rows[0]["camis"]
    entry = record["violations"][0]
    assert set(entry) >= {"inspection_date", "grade_date", "score"}
    dated = [e["inspection_date"] for e in record["violations"] if e["inspection_date"]]
    assert all(len(d) == 10 and d[2] == "-" and d[5] == "-" for d in dated)
    pins = [json.loads(r["json"]) for r in jobs.export_pins_json(spark, sf0001).collect()]
    assert all(set(p) == {"lat", "lng", "name", "cuisine", "grade", "camis"} for p in pins)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_filters_and_stay_in_the_jvm(spark, sf001):
    listed = jobs.manhattan_grade_a(spark, sf001)
    plan = plan_of(listed)
    assert "PushedFilters: [IsNotNull(boro), IsNotNull(grade), EqualTo(boro,MANHATTAN), EqualTo(grade,A)]" in plan
    for name in ["build_profiles", "answer_list_requests", "restaurant_report", "map_layer"]:
        p = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    folded = api.list_rows(jobs.stored_profiles(spark, sf001))
    assert "Exchange" not in plan_of(folded)


def test_lookup_pushes_the_id_into_both_scans(spark, sf001):
    plan = plan_of(jobs.lookup_restaurant(spark, sf001))
    assert plan.count("PushedFilters: [IsNotNull(camis), EqualTo(camis,30075123)]") == 2


def test_report_and_history_for_one_id(spark, sf001):
    one = jobs.restaurant_report(spark, sf001, camis=" 30075123 ")
    assert [r["camis"] for r in one.collect()] == [30075123]
    assert jobs.restaurant_report(spark, sf001, camis="3007x").count() == 0
    entries = jobs.restaurant_history(spark, sf001, camis="30075123")
    full = jobs.restaurant_history(spark, sf001).where("camis = 30075123")
    assert entries.count() == full.count() > 0
