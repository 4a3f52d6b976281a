"""Hand-written inspection rows covering the awkward cases, end to end from a Latin-1 CSV."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from plateview.functions.text import integral_text
from plateview.operators import bulk, cleaning, geo, search
from plateview.operators.profiles import (
    collect_history,
    explode_profile_history,
    fold_profiles,
    history_entries,
    nest_history,
    recency_order,
)
from plateview.plans import api
from plateview.plans.ingest import ingest_inspections
from plateview.plans import jobs
from plateview.plans.store import ProfileStore
from plateview.schema import DETAIL_COLUMNS
from plateview.session import scratch_path
from plateview.sources.csv_source import read_inspections_csv

# Invented rows, made up for the test: renames, padded and lower-case
# categories, '.0' suffixes, NaN tokens, zero coordinates, an impossible date,
# a doubled quote and an accented name that must survive Latin-1 decoding.
ROWS_CSV = """CAMIS,DBA,BORO,BUILDING,STREET,ZIPCODE,PHONE,CUISINE DESCRIPTION,INSPECTION DATE,ACTION,VIOLATION CODE,VIOLATION DESCRIPTION,CRITICAL FLAG,SCORE,GRADE,GRADE DATE,INSPECTION TYPE,Latitude,Longitude,NTA
1,Old Uno,Manhattan,12,Mott St,10013,2125550101,Italian,28-11-2023,Violations cited,02B,Hot holding,Critical,12, a ,28-11-2023,Re-inspection,40.715,-73.998,MN27
1,Café **Uno**, manhattan ,12,Mott St,10013,,italian,05-03-2024,Violations cited,04L,Mice,Critical,21,,,Initial,40.715,-73.998,MN27
1,Café **Uno**,Manhattan,12,Mott St,10013,,Italian,05-03-2024,Violations cited,10F,"Surface ""worn"", cracked",Not Critical,21,,,Initial,40.715,-73.998,MN27
2,China Garden,Queens,7-01,Main St,11354.0,7185550102,Chinese,01-06-2024,Violations cited,06C,Food uncovered,Critical,18,B,01-06-2024,Initial,40.76,,QN22
2,China Garden,Queens,7-01,Main St,11354.0,7185550102,Chinese,01-05-2024,Violations cited,04L,Mice,Critical,30.0,C,01-07-2024,Re-inspection,40.76,,QN22
3,Pop Up,0,,,,,,,,,,Not Applicable,,,,,,,
4,Taco Bay,Staten Island,3,Bay St,10301,7185550104,Mexican,10-01-2024,No violations were recorded,NaN,NaN,Not Applicable,0,Z,10-01-2024,Initial,0,0,SI22
5,Brooklyn Curry,Brooklyn,9,Court St,11201,7185550105,Indian,31-02-2024,Violations cited,08A,Harborage,Not Critical,9,A,,Initial,40.69,-73.99,BK73
5,Brooklyn Curry,Brooklyn,9,Court St,11201,7185550105,Indian,02-02-2024,Violations cited,10F,Surface worn,Not Critical,7,N,02-02-2024,Initial,40.69,-73.99,BK73
"""

# Seven neighbourhood entries chosen to shadow borough and name searches.
NEIGHBORHOODS = [
    ("BK09", "Brooklyn Docks-Tanner Rise"),
    ("BK73", "Upper Reach-Lower Reach"),
    ("MN20", "Merrow Hill-Pier Bay"),
    ("MN27", "Chinaberry"),
    ("QN22", "Fallow Mill"),
    ("QN51", "Merrow Hill"),
    ("SI22", "West Orley-New Orley-St. Orme"),
]


@pytest.fixture(scope="module")
def csv_path():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "rows.csv")
    with open(path, "w", encoding="latin-1", newline="") as f:
        f.write(ROWS_CSV)
    return path


@pytest.fixture(scope="module")
def nbh(spark):
    return spark.createDataFrame(NEIGHBORHOODS, "code string, name string")


@pytest.fixture(scope="module")
def profiles(spark, csv_path):
    rows = cleaning.clean_inspections(read_inspections_csv(spark, csv_path))
    return nest_history(fold_profiles(rows), history_entries(rows)).cache()


def by_camis(df, col):
    return {r["camis"]: r[col] for r in df.select("camis", col).collect()}


def test_csv_decodes_latin1_quotes_and_binds_by_header(spark, csv_path):
    rows = read_inspections_csv(spark, csv_path)
    assert rows.count() == 9
    names = {r["dba"] for r in rows.collect()}
    assert "Café **Uno**" in names
    descriptions = {r["violation_description"] for r in rows.collect()}
    assert 'Surface "worn", cracked' in descriptions
    assert dict(rows.dtypes)["camis"] == "bigint" and dict(rows.dtypes)["latitude"] == "double"


def test_profile_values(profiles):
    assert by_camis(profiles, "phone") == {
        1: None, 2: "7185550102", 3: None, 4: "7185550104", 5: "7185550105"
    }
    assert by_camis(profiles, "grade") == {1: "A", 2: "B", 3: None, 4: "Z", 5: "N"}
    lg = by_camis(profiles.withColumn("lg", F.coalesce("list_grade", "grade")), "lg")
    assert lg == {1: "A", 2: "C", 3: None, 4: "Z", 5: "N"}
    detail = api.restaurant_report(profiles)
    assert by_camis(detail, "grade") == {1: "A", 2: "B", 3: None, 4: "Z", 5: "N"}
    assert by_camis(profiles, "history_size") == {1: 3, 2: 2, 3: 1, 4: 1, 5: 2}
    assert by_camis(profiles, "dba")[1] == "Café **Uno**"
    assert by_camis(profiles, "zipcode")[2] == "11354"


def test_detail_labels(profiles):
    report = {r["camis"]: r for r in api.restaurant_report(profiles).collect()}
    assert report[4]["score"] == "0"
    assert report[3]["phone"] == "This Data is Not Available yet"
    assert report[3]["address"] == " , 0 "
    assert report[1]["address"] == "12 Mott St, MANHATTAN 10013"
    assert report[5]["badge"] == "pending" and report[2]["badge"] == "B"
    history = explode_profile_history(profiles)
    labelled = {(r["camis"], r["pos"]): r for r in api.restaurant_history(history).collect()}
    assert labelled[(4, 1)]["description_label"] == "No Violations Recorded"
    assert labelled[(4, 1)]["code_label"] == "This Data is Not Available yet"
    assert labelled[(3, 1)]["critical"] is False


@pytest.mark.parametrize(
    "kwargs, expected",
    [
        ({"borough": "manhattan"}, [1]),
        ({"grade": "b"}, [2]),
        ({"grade": "z"}, [3, 4]),
        ({"search_term": "11354"}, [2]),
        ({"search_term": "china"}, [1]),
        ({"search_term": "brooklyn"}, []),
        ({"search_term": "staten island"}, [4]),
        ({"search_term": " main st "}, [2]),
        ({"search_term": "%"}, []),
        ({"search_term": "  "}, [1, 2, 4, 5]),
    ],
)
def test_list_requests(profiles, nbh, kwargs, expected):
    rows = api.find_restaurants(profiles, nbh, **kwargs).select("camis").collect()
    assert sorted(r["camis"] for r in rows) == expected


def test_bulk_answers_equal_single_requests(spark, profiles, nbh):
    requests = [
        (1, None, None, None, None, None, "china"),
        (2, "manhattan", None, "", None, None, None),
        (3, None, None, "z", None, None, None),
        (4, None, None, None, None, None, "  "),
        (5, " manhattan", None, None, None, None, None),
        (6, None, "chinese", None, None, None, "garden"),
        (7, None, None, None, None, None, "%"),
        (8, None, None, None, None, None, None),
    ]
    reqs = spark.createDataFrame(
        requests,
        "request_id long, borough string, cuisine string, grade string, "
        "neighborhood string, zipcode string, search string",
    )
    got = {}
    for r in bulk.answer_list_requests(reqs, profiles, nbh).collect():
        got.setdefault(r["request_id"], []).append((r["pos"], r["camis"]))
    for rid, b, c, g, _n, _z, s in requests:
        single = api.find_restaurants(profiles, nbh, b, c, g, s).select("camis").collect()
        want = sorted((r["camis"] for r in single), key=lambda x: (x is None, x))
        assert [camis for _, camis in sorted(got.get(rid, []))] == want, rid


def test_pins_markers_and_bounds(profiles):
    pins = geo.project_pins(
        geo.drop_unlocated(
            profiles.select(
                "camis", "dba", "cuisine", F.coalesce("list_grade", "grade").alias("list_grade"),
                *[v.alias(k) for k, v in geo.imputed_position().items() if k != "imputed"],
            )
        )
    )
    placed = {r["camis"]: (r["lat"], r["lng"]) for r in pins.collect()}
    assert placed == {
        1: (40.715, -73.998), 2: (40.7282, -73.7949), 4: (0.0, 0.0), 5: (40.69, -73.99)
    }
    markers = geo.markers(profiles.withColumn("list_grade", F.coalesce("list_grade", "grade")))
    assert sorted(r["camis"] for r in markers.collect()) == [1, 2, 5]
    b = geo.map_bounds(markers).first()
    assert b["marker_count"] == 3
    assert round(b["south"], 5) == 40.68236 and round(b["north"], 5) == 40.73584
    assert round(b["west"], 5) == -74.03862 and round(b["east"], 5) == -73.75428
    empty = geo.map_bounds(markers.limit(0)).first()
    assert empty["marker_count"] == 0 and empty["south"] is None
    assert (empty["center_lat"], empty["center_lng"]) == (40.75, -73.99)


def test_lookup_accepts_only_signed_ascii_ids(profiles):
    assert search.lookup_restaurant(profiles, " +0001 ").count() == 1
    for text in ["1x", "1.0", "٣", "99999999999999999999999", "", None, "7"]:
        assert search.lookup_restaurant(profiles, text).count() == 0


def test_ingest_twice_keeps_every_row(spark, csv_path):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/stored"
    for _ in range(2):
        loaded, preview = ingest_inspections(spark, csv_path, target)
        assert loaded.first()["loaded_rows"] == 9
        assert preview.count() == 5
    assert [r["camis"] for r in preview.collect()][:3] == [1, 1, 1]


def test_multi_line_fields_need_the_option(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "lines.csv")
    # Invented row, made up for the test, with a line break inside a quoted field.
    header = ROWS_CSV.splitlines()[0]
    row = '9,Two\nLines,Queens,1,Main St,11354,,Thai,01-02-2024,Violations cited,04L,"Mice\nand more",Critical,5,A,01-02-2024,Initial,40.7,-73.8,QN22'
    with open(path, "w", encoding="latin-1", newline="") as f:
        f.write(header + "\n" + row.replace("Two\nLines", '"Two\nLines"') + "\n")
    rows = read_inspections_csv(spark, path, multi_line=True).collect()
    assert len(rows) == 1 and rows[0]["dba"] == "Two\nLines"
    assert rows[0]["violation_description"] == "Mice\nand more"


def test_day_first_dates_are_strict(spark):
    import datetime as dt
    import re

    from plateview.functions.dates import parse_day_first

    values = ["29-02-2024", "29-02-2023", "00-01-2024", "01-13-2024", "01-01-0000",
              "01-01-1900", "31-04-2024", "31-12-9999", "٠١-٠١-٢٠٢٤", "1-1-2024",
              "01-01-24", " 01-01-2024", "2024-01-01", "NaN"]

    def expected(v):
        if not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", v):
            return None
        try:
            return dt.datetime.strptime(v, "%d-%m-%Y").date()
        except ValueError:
            return None

    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", parse_day_first("s").alias("d")).collect()}
    assert got == {v: expected(v) for v in values}


def test_csv_folder_binds_each_file_by_its_own_header(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in [("a.csv", "CAMIS,DBA,BORO\n1,Old Uno,Queens\n"), ("b c.csv", "DBA,BORO,CAMIS\nTaco Bay,Bronx,4\n")]:
        with open(os.path.join(folder, name), "w", encoding="latin-1") as f:
            f.write(text)
    rows = read_inspections_csv(spark, folder).select("camis", "dba", "boro").collect()
    assert sorted(map(tuple, rows)) == [(1, "Old Uno", "Queens"), (4, "Taco Bay", "Bronx")]


def test_doubles_keep_their_shortest_decimal_text(spark):
    values = {11201.0: "11201", 0.12345678901234: "0.12345678901234", 1e-13: "0.0000000000001",
              12345678.5: "12345678.5", 1e19: "1" + "0" * 19, -1.5e40: "-15" + "0" * 39, -0.5: "-0.5", float("nan"): None}
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(integral_text("v")).collect()
    assert [r[0] for r in rows] == list(values.values())


def test_history_and_dates_of_a_restaurant(spark, csv_path, profiles):
    history = history_entries(cleaning.clean_inspections(read_inspections_csv(spark, csv_path)))
    listed = {r["camis"]: r for r in api.format_list_dates(profiles, history).collect()}
    assert [d["inspection_date"] for d in listed[1]["dates"]] == ["05-03-2024", "05-03-2024", "28-11-2023"]
    assert [d["grade_date"] for d in listed[2]["dates"]] == ["01-06-2024", "01-07-2024"]
    collected = {r["camis"]: r for r in collect_history(profiles).collect()}
    assert [v["violation_code"] for v in collected[2]["violations"]] == ["06C", "04L"]
    assert profiles.select(*DETAIL_COLUMNS).where("camis = 4").first()["dba"] == "Taco Bay"


def test_exported_json(profiles, nbh):
    records = {r["camis"]: json.loads(r["json"]) for r in api.result_json(profiles).collect()}
    # The second restaurant's newest visit has a B, but its C has the newer grade date.
    assert records[1]["grade"] == "A" and records[2]["grade"] == "C"
    assert [v["inspection_date"] for v in records[2]["violations"]] == ["01-06-2024", "01-05-2024"]
    assert records[3]["grade"] is None and records[3]["zipcode"] is None
    pins = [json.loads(r["json"]) for r in api.pins_json(api.map_layer(profiles, nbh, borough="manhattan")).collect()]
    assert [(p["camis"], p["lat"], p["lng"], p["grade"]) for p in pins] == [(1, 40.715, -73.998, "A")]


def test_dominant_date_pair_is_sorted_in_several_tasks(spark):
    day = dt.date(2024, 1, 2)
    rows = spark.range(20000).select(F.col("id").alias("camis"), F.lit(day).alias("inspection_date"), F.lit(day).alias("grade_date"))
    ranked = recency_order(rows)
    assert ranked.where("recency_rank = 1").count() == 20000
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = recency_order(rows).select(F.spark_partition_id().alias("task")).collect()
        assert len({r["task"] for r in tasks}) > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_view_is_measured_with_the_markers(profiles, nbh):
    view = Observation("view")
    markers = api.map_layer(profiles, nbh, view=view)
    assert len(markers.collect()) == 3
    assert view.get == geo.map_bounds(markers).first().asDict()


def test_csv_folder_takes_the_same_jobs_for_any_number_of_files(spark):
    jobs = []
    for files in (3, 30):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for i in range(files):
            names, row = (("CAMIS", "DBA"), f"{i},Stand {i}") if i % 2 else (("DBA", "CAMIS"), f"Stand {i},{i}")
            with open(os.path.join(folder, f"part {i}.csv"), "w", encoding="latin-1") as f:
                f.write(f"{','.join(names)}\n{row}\n")
        spark.sparkContext.setJobGroup(folder, "header discovery")
        rows = read_inspections_csv(spark, folder)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(folder)))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert {(r["camis"], r["dba"]) for r in rows.collect()} == {(i, f"Stand {i}") for i in range(files)}
    assert jobs[0] == jobs[1]


def test_half_written_search_index_is_replaced(spark, sf0001):
    rows = jobs.stored_profiles(spark, sf0001)
    store = ProfileStore(scratch_path(spark, "half"))
    rows.write.parquet(store.profiles_path)
    rows.select("camis").limit(1).write.parquet(store.text_index_path)
    index, frequencies = store.search_index(spark)
    assert index.columns == ["camis", "gram"] and frequencies.where("df > 1").count() > 0
