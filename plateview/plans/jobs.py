"""Runnable jobs over a folder of tables, one per query the library answers.

Each job takes a SparkSession and the folder holding the Parquet tables
(``inspection_rows``, ``stored_documents``, ``neighborhoods``,
``list_requests``, ``detail_requests``) and returns a DataFrame. Keyword
arguments carry the request parameters with example values.

Profiles are built once per input: the first job that needs a table of the
profile store (profiles, positioned history, search index) builds it from
``inspection_rows`` under the session's checkpoint folder, and later jobs
read it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateview.functions import labels as L
from plateview.functions.dates import format_iso
from plateview.functions.text import MISSING_TOKENS
from plateview.operators import bulk, cleaning, geo, nearby, profiles as P, risk, search, summaries, validation, visits
from plateview.operators.search import DEFAULT_LIMIT
from plateview.plans import api
from plateview.plans import maintenance
from plateview.plans.maintenance import VersionedProfiles
from plateview.plans.store import ProfileStore, input_signature, store_for
from plateview.schema import (
    DETAIL_COLUMNS,
    DETAIL_REQUEST_SCHEMA,
    LIST_REQUEST_SCHEMA,
    NEIGHBORHOOD_SCHEMA,
    PROFILE_COLUMNS,
    RAW_SCHEMA,
)
from plateview.session import scratch_path
from plateview.sources import documents as D
from plateview.sources.tables import load_count as count_rows
from plateview.sources.tables import preview_rows as preview
from plateview.streaming.answers_stream import read_answers, start_answer_stream


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table in the folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw inspection feed, read with its fixed text schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "inspection_rows"))


def neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbourhood lookup: code and name."""
    return spark.read.schema(NEIGHBORHOOD_SCHEMA).parquet(table_path(data_dir, "neighborhoods"))


def list_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of list requests, as typed into the page."""
    return spark.read.schema(LIST_REQUEST_SCHEMA).parquet(table_path(data_dir, "list_requests"))


def detail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of detail requests: the id text typed in the path."""
    return spark.read.schema(DETAIL_REQUEST_SCHEMA).parquet(
        table_path(data_dir, "detail_requests")
    )


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as typed, cleaned rows."""
    return cleaning.clean_inspections(raw_rows(spark, data_dir))


def store(spark: SparkSession, data_dir: str) -> ProfileStore:
    """The profile store of ``inspection_rows`` in ``data_dir``, built on first use."""
    return store_for(spark, table_path(data_dir, "inspection_rows"),
                     lambda: clean_rows(spark, data_dir))


def stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profile scalars (no nested history)."""
    return store(spark, data_dir).profiles(spark)


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history entries with their list positions."""
    return store(spark, data_dir).history(spark)


# Cleaning ------------------------------------------------------------------

def clean_inspections(spark, data_dir):
    """Typed, cleaned rows, one per feed row."""
    return clean_rows(spark, data_dir)


def normalize_categories(spark, data_dir):
    """Feed rows with borough, cuisine and grade trimmed and upper-cased."""
    return cleaning.normalize_categories(raw_rows(spark, data_dir))


def parse_dates(spark, data_dir):
    """Raw date text next to the strictly parsed day-first dates."""
    raw = raw_rows(spark, data_dir)
    return raw.select(
        "camis",
        F.col("inspection_date").alias("inspection_date_text"),
        F.col("grade_date").alias("grade_date_text"),
        *[cleaning.parse_day_first(c).alias(c) for c in cleaning.DATE_COLUMNS],
    )


def validate_inspections(spark, data_dir):
    """Per raw column: missing values, tokens and unreadable values."""
    return validation.validate_inspections(raw_rows(spark, data_dir))


def recency_order(spark, data_dir):
    """Cleaned rows newest first with the dense rank of their date pair."""
    return P.recency_order(clean_rows(spark, data_dir))


# Stored documents ----------------------------------------------------------

def documents(spark, data_dir):
    """The stored document collection, read with its fixed schema."""
    return D.read_documents(spark, table_path(data_dir, "stored_documents"))


def nullify_missing(spark, data_dir):
    """Documents with missing-value tokens and NaN turned into null."""
    return cleaning.nullify_missing(documents(spark, data_dir), MISSING_TOKENS)


def zipcode_text(spark, data_dir):
    """ZIP code and phone of each document as digit text, score as int."""
    return cleaning.zipcode_text(documents(spark, data_dir))


def read_stored_documents(spark, data_dir):
    """Documents brought to the cleaned inspection-row form."""
    return D.read_stored_documents(spark, table_path(data_dir, "stored_documents"))


def resolve_coordinates(spark, data_dir):
    """Each document's coordinates from whichever alias column holds them."""
    return cleaning.resolve_coordinates(documents(spark, data_dir))


def valid_markers(spark, data_dir):
    """Documents a map can place, zero and NaN treated as missing."""
    return geo.valid_markers(documents(spark, data_dir))


def build_profiles_from_documents(spark, data_dir):
    """Profiles folded from the document collection instead of the feed."""
    key = table_path(data_dir, "stored_documents")
    s = store_for(spark, key, lambda: read_stored_documents(spark, data_dir))
    return s.nested(spark).select(*PROFILE_COLUMNS)


# Profiles ------------------------------------------------------------------

def build_profiles(spark, data_dir):
    """Fold the feed into the stored profile tables and read them back, history nested."""
    return store(spark, data_dir).nested(spark).select(*PROFILE_COLUMNS)


def latest_attributes(spark, data_dir):
    """Per restaurant, the attributes of its newest row."""
    return P.latest_attributes(stored_profiles(spark, data_dir))


def latest_known_grade(spark, data_dir):
    """Per restaurant, the latest known grade and grade date."""
    return P.latest_known_grade(stored_profiles(spark, data_dir))


def collect_history(spark, data_dir):
    """Per restaurant, its whole sorted history and its size."""
    history = stored_history(spark, data_dir)
    # Every restaurant has one first entry, so the folded profiles are not needed.
    restaurants = history.where(F.col("pos") == 1).select("camis", "pos")
    return P.collect_history(P.nest_history(restaurants, history))


def list_grade(spark, data_dir):
    """The grade filters use next to the grade the list shows."""
    return P.list_grade(stored_profiles(spark, data_dir))


def latest_inspection(spark, data_dir):
    """Per restaurant, the entry of its most recent dated inspection."""
    return P.latest_inspection(stored_profiles(spark, data_dir))


def overlay_latest_inspection(spark, data_dir):
    """Profile values with the latest inspection overlaid."""
    return P.overlay_latest_inspection(stored_profiles(spark, data_dir))


def grade_disagreement(spark, data_dir):
    """Restaurants whose list grade differs from their filter grade."""
    lg = P.list_grade(stored_profiles(spark, data_dir))
    return lg.where(~F.col("grade").eqNullSafe(F.col("list_grade")))


def manhattan_grade_a(spark, data_dir, borough="Manhattan", grade="A"):
    """Manhattan restaurants currently graded A."""
    p = stored_profiles(spark, data_dir)
    return search.filter_grade(search.filter_borough(p, borough), grade).select(
        "camis", "dba", "grade_date"
    )


def detail_columns(spark, data_dir):
    """Profiles projected to the columns the detail page reads."""
    return store(spark, data_dir).nested(spark).select(*DETAIL_COLUMNS)


def explode_history(spark, data_dir):
    """One row per history entry with its list position."""
    return P.explode_history(stored_history(spark, data_dir))


def cap_results(spark, data_dir, n=DEFAULT_LIMIT):
    """Positions of the ``n`` profiles with the lowest ids."""
    p = stored_profiles(spark, data_dir).select("camis")
    return search.cap_results(p, n, pos="pos").select("camis", "pos")


# Filters and search --------------------------------------------------------

def filter_borough(spark, data_dir, borough="brooklyn"):
    """Profiles in the requested borough."""
    return search.filter_borough(stored_profiles(spark, data_dir), borough).select("camis", "boro")


def filter_cuisine(spark, data_dir, cuisine="pizza"):
    """Profiles with the requested cuisine, as a whole value."""
    return search.filter_cuisine(stored_profiles(spark, data_dir), cuisine).select(
        "camis", "cuisine"
    )


def filter_grade(spark, data_dir, grade="b"):
    """Profiles whose latest known grade is the requested one."""
    return search.filter_grade(stored_profiles(spark, data_dir), grade).select("camis", "grade")


def filter_pending(spark, data_dir):
    """Profiles graded Z or never graded."""
    return search.filter_pending(stored_profiles(spark, data_dir)).select("camis", "grade")


def filter_facets(spark, data_dir, borough="Queens", cuisine=None, grade="a"):
    """Profiles passing the given facets."""
    p = stored_profiles(spark, data_dir)
    return search.filter_facets(p, borough, cuisine, grade).select(
        "camis", "boro", "cuisine", "grade"
    )


def search_zip(spark, data_dir, term=" 11215 "):
    """Profiles whose ZIP code equals an all-digit term."""
    return search.search_zip(stored_profiles(spark, data_dir), term).select("camis", "zipcode")


def match_neighborhoods(spark, data_dir, term="hollow"):
    """Neighbourhood codes whose names contain the term."""
    return search.match_neighborhoods(neighborhoods(spark, data_dir), term)


def search_neighborhood(spark, data_dir, term=" murray "):
    """Profiles in neighbourhoods whose names contain the term."""
    p = stored_profiles(spark, data_dir)
    return search.search_neighborhood(p, neighborhoods(spark, data_dir), term).select(
        "camis", "nta"
    )


def search_text(spark, data_dir, term=" main st "):
    """Profiles whose name, street, borough or cuisine contains the term."""
    return search.search_text(stored_profiles(spark, data_dir), term).select("camis")


def search_restaurants(spark, data_dir, term="garden"):
    """Profiles found by the one route the term takes, and that route."""
    p = stored_profiles(spark, data_dir)
    found, route = search.search_restaurants(p, neighborhoods(spark, data_dir), term)
    return found.select("camis", F.lit(route).alias("route"))


def filter_neighborhood(spark, data_dir, name="murray hollow"):
    """Profiles in the neighbourhood named exactly; unknown names filter nothing."""
    p = stored_profiles(spark, data_dir)
    return search.filter_neighborhood(p, neighborhoods(spark, data_dir), name).select(
        "camis", "nta"
    )


def filter_zipcode(spark, data_dir, zipcode="11215"):
    """Profiles with exactly the requested ZIP code."""
    return search.filter_zipcode(stored_profiles(spark, data_dir), zipcode).select(
        "camis", "zipcode"
    )


def lookup_restaurant(spark, data_dir, camis="30075123"):
    """The profile of one restaurant with its history, found by the id text."""
    s = store(spark, data_dir)
    number = search.parse_camis(camis)
    wanted = F.lit(False) if number is None else F.col("camis") == F.lit(number).cast("bigint")
    return s.nested(spark, only=wanted).select(*PROFILE_COLUMNS)


# The list and its map ------------------------------------------------------

def find_restaurants(spark, data_dir, borough="Brooklyn", cuisine=None, grade=None,
                     search="pizza", limit=DEFAULT_LIMIT, neighborhood=None, zipcode=None):
    """The result list: facets, one search route, at most ``limit`` rows."""
    return api.find_restaurants(stored_profiles(spark, data_dir), neighborhoods(spark, data_dir),
                                borough, cuisine, grade, search, limit, neighborhood, zipcode)


def map_layer(spark, data_dir, borough="Brooklyn", cuisine=None, grade=None, search="pizza",
              limit=DEFAULT_LIMIT, neighborhood=None, zipcode=None, view=None):
    """Coloured markers of the result list; the Observation ``view`` takes the map view over them in the same run."""
    return api.map_layer(stored_profiles(spark, data_dir), neighborhoods(spark, data_dir),
                         borough, cuisine, grade, search, limit, neighborhood, zipcode, view)


def map_bounds(spark, data_dir, **kwargs):
    """The padded map view over the result list's markers."""
    return geo.map_bounds(map_layer(spark, data_dir, **kwargs))


def export_results_json(spark, data_dir, **kwargs):
    """The result list serialised as JSON records, history included."""
    listed = find_restaurants(spark, data_dir, **kwargs).select("camis")
    return api.result_json(store(spark, data_dir).nested(spark, ids=listed))


def export_pins_json(spark, data_dir, **kwargs):
    """The list's markers serialised as JSON records."""
    return api.pins_json(map_layer(spark, data_dir, **kwargs))


def format_list_dates(spark, data_dir):
    """Every date of each profile as day-first text, history dates nested."""
    s = store(spark, data_dir)
    return api.format_list_dates(s.profiles(spark), s.history(spark))


def format_detail_dates(spark, data_dir):
    """Each profile's grade date as ISO text."""
    return stored_profiles(spark, data_dir).select(
        "camis", format_iso("grade_date").alias("grade_date")
    )


def grade_badge(spark, data_dir):
    """Each profile's badge class."""
    return stored_profiles(spark, data_dir).select(
        "camis", "grade", L.grade_badge("grade").alias("badge")
    )


def grade_color(spark, data_dir):
    """Each profile's marker colour."""
    return stored_profiles(spark, data_dir).select(
        "camis", "grade", L.grade_color("grade").alias("color")
    )


def grade_label(spark, data_dir):
    """Each profile's printed grade."""
    return stored_profiles(spark, data_dir).select(
        "camis", L.grade_label("grade").alias("grade_label")
    )


def display_name(spark, data_dir):
    """Each profile's name without the '**' marks."""
    return stored_profiles(spark, data_dir).select(
        "camis", L.display_name("dba").alias("display_name")
    )


def card_lines(spark, data_dir):
    """The two text lines of each list card."""
    return stored_profiles(spark, data_dir).select(
        "camis", L.subtitle().alias("subtitle"), L.street_line().alias("street_line")
    )


def full_address(spark, data_dir):
    """Each profile's one-line address."""
    return stored_profiles(spark, data_dir).select(
        "camis", L.full_address().alias("address")
    )


# Geography -----------------------------------------------------------------

def attach_centroid(spark, data_dir):
    """Each profile's borough centroid."""
    return geo.attach_centroid(stored_profiles(spark, data_dir))


def impute_coordinates(spark, data_dir):
    """Each profile's position, with centroid imputation."""
    return geo.impute_coordinates(stored_profiles(spark, data_dir))


def drop_unlocated(spark, data_dir):
    """Profiles that have a position after imputation."""
    return geo.drop_unlocated(impute_coordinates(spark, data_dir)).select("camis", "lat", "lng")


def project_pins(spark, data_dir):
    """Map pins for every located profile."""
    p = stored_profiles(spark, data_dir)
    pos = geo.imputed_position()
    located = geo.drop_unlocated(
        p.select("camis", "dba", "cuisine", F.coalesce("list_grade", "grade").alias("list_grade"),
                 pos["lat"].alias("lat"), pos["lng"].alias("lng"))
    )
    return geo.project_pins(located)


# Detail pages --------------------------------------------------------------

def fill_unavailable(spark, data_dir, placeholder=L.PLACEHOLDER):
    """Detail fields with the placeholder for missing values."""
    return api.fill_unavailable(stored_profiles(spark, data_dir), placeholder)


def restaurant_report(spark, data_dir, camis=None, placeholder=L.PLACEHOLDER):
    """Detail headers of every restaurant, or of the one the id text ``camis`` names."""
    profiles = stored_profiles(spark, data_dir)
    if camis is not None:
        profiles = search.lookup_restaurant(profiles, camis)
    return api.restaurant_report(profiles, placeholder)


def restaurant_history(spark, data_dir, camis=None, placeholder=L.PLACEHOLDER):
    """Labelled histories of every restaurant, or of the one the id text ``camis`` names."""
    history = stored_history(spark, data_dir)
    if camis is not None:
        history = search.lookup_restaurant(history, camis)
    return api.restaurant_history(history, placeholder)


def is_critical(spark, data_dir):
    """Each history entry flagged critical or not."""
    h = stored_history(spark, data_dir)
    return h.select("camis", "pos", "critical_flag",
                    L.is_critical("critical_flag").alias("critical"))


def violation_code_label(spark, data_dir, placeholder=L.PLACEHOLDER):
    """Each history entry's printed violation code."""
    h = stored_history(spark, data_dir)
    return h.select("camis", "pos",
                    L.violation_code_label("violation_code", placeholder).alias("code_label"))


def violation_description_label(spark, data_dir, placeholder=L.PLACEHOLDER):
    """Each history entry's printed violation description."""
    h = stored_history(spark, data_dir)
    return h.select(
        "camis", "pos",
        L.violation_description_label("violation_description", "action", placeholder).alias(
            "description_label"
        ),
    )


# Visits and neighbours ------------------------------------------------------

def inspection_visits(spark, data_dir):
    """One row per restaurant visit, with its score, grade and number of violations."""
    return visits.inspection_visits(clean_rows(spark, data_dir))


def repeat_violations(spark, data_dir):
    """Violations that an inspection found again on the next inspection day."""
    return visits.repeat_violations(clean_rows(spark, data_dir))


def grade_periods(spark, data_dir):
    """The grade history of every restaurant as periods with start and end."""
    return visits.grade_periods(clean_rows(spark, data_dir))


def nearest_grade_a(spark, data_dir, k=3):
    """For every restaurant not graded A, the ``k`` nearest of the same cuisine that are."""
    placed = stored_profiles(spark, data_dir).where(F.col("camis").isNotNull() & F.col("cuisine").isNotNull() & nearby.position_known())
    columns = [F.col("camis").alias("id"), F.col("cuisine").alias("kind"), F.col("latitude").alias("lat"), F.col("longitude").alias("lng")]
    best = F.col("grade").eqNullSafe("A")
    found = nearby.nearest(placed.where(~best).select(columns), placed.where(best).select(columns), k)
    return found.select(F.col("id").alias("camis"), "pos", F.col("near_id").alias("near_camis"), "distance_m")


def violations_together(spark, data_dir, min_share=0.01):
    """Sets of violations that at least ``min_share`` of the visits with violations cited together."""
    return visits.violations_together(clean_rows(spark, data_dir), min_share)


def visit_risk(spark, data_dir, cutoff="2026-07-01"):
    """How likely each visit from ``cutoff`` on was to find a critical violation, judged by what was known before."""
    return risk.visit_risk(visits.inspection_visits(clean_rows(spark, data_dir)), dt.date.fromisoformat(cutoff))


# Summaries for the page ------------------------------------------------------

def facet_counts(spark, data_dir):
    """How many restaurants each choice of borough, cuisine and grade would show."""
    return summaries.facet_counts(stored_profiles(spark, data_dir))


def neighborhood_grades(spark, data_dir):
    """Restaurants per grade, share graded A and mean latest score of every neighbourhood."""
    return summaries.neighborhood_grades(stored_profiles(spark, data_dir), neighborhoods(spark, data_dir))


def map_tiles(spark, data_dir):
    """Counts by grade for every map tile with a restaurant, at every zoom level."""
    listed = stored_profiles(spark, data_dir).withColumn("list_grade", F.coalesce("list_grade", "grade"))
    return summaries.map_tiles(geo.markers(listed))


# Request logs --------------------------------------------------------------

_ANSWERED: dict[tuple, str] = {}


def answered_list_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged list request answered with marker fields, written once per session.

    Answers, markers and map views all derive from this table, so the log is
    matched against the profiles once and the result stored in the shared
    scratch folder.
    """
    s = store(spark, data_dir)
    key = (spark.sparkContext.applicationId, s.root,
           input_signature(spark, table_path(data_dir, "list_requests")),
           input_signature(spark, table_path(data_dir, "neighborhoods")))
    path = _ANSWERED.get(key)
    if path is None:
        path = scratch_path(spark, "answered")
        bulk.list_request_results(
            list_requests(spark, data_dir), s.profiles(spark), neighborhoods(spark, data_dir),
        ).write.parquet(path)
        _ANSWERED[key] = path
    return spark.read.parquet(path)


def answer_list_requests(spark, data_dir):
    """Every logged list request's results, in order, capped at 200."""
    return answered_list_requests(spark, data_dir).select(
        "request_id", "pos", "camis", "list_grade"
    )


def answer_full_list_requests(spark, data_dir):
    """Every logged list request answered with all six arguments."""
    s = store(spark, data_dir)
    return bulk.answer_list_requests(
        list_requests(spark, data_dir), s.profiles(spark), neighborhoods(spark, data_dir),
        all_facets=True,
    )


def map_list_requests(spark, data_dir):
    """Markers for every logged list request."""
    return bulk.markers_of_results(answered_list_requests(spark, data_dir))


def bounds_list_requests(spark, data_dir):
    """The map view for every logged list request."""
    markers = map_list_requests(spark, data_dir)
    return bulk.bounds_list_requests(list_requests(spark, data_dir), markers)


def request_hot_keys(spark, data_dir):
    """Each set of list arguments with its number of requests and of restaurants found, to size caches."""
    s = store(spark, data_dir)
    return bulk.request_hot_keys(
        list_requests(spark, data_dir), s.profiles(spark), neighborhoods(spark, data_dir), s.search_index(spark)
    )


def answer_detail_requests(spark, data_dir):
    """Every logged detail request: found or not, and header fields."""
    report = api.restaurant_report(stored_profiles(spark, data_dir))
    return bulk.answer_detail_requests(detail_requests(spark, data_dir), report)


# Loads and table maintenance -------------------------------------------------

def load_count(spark, data_dir):
    """How many feed rows there are."""
    return count_rows(raw_rows(spark, data_dir))


def preview_rows(spark, data_dir, n=5):
    """The first rows of the feed in a fixed order."""
    return preview(raw_rows(spark, data_dir), n)


def utc_instant(text: str) -> Column:
    """The instant ``text`` ('yyyy-MM-dd HH:mm:ss') names in UTC, whatever the session zone."""
    return F.lit(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc))


_REFRESHED: dict[tuple, VersionedProfiles] = {}


def refreshed_table(spark: SparkSession, data_dir: str, cutoff: str) -> VersionedProfiles:
    """A versioned table: version 1 from rows loaded before ``cutoff`` (UTC), version 2 with the later rows upserted.

    Made once per session and input.
    """
    key = (spark.sparkContext.applicationId, cutoff, input_signature(spark, table_path(data_dir, "inspection_rows")))
    if key not in _REFRESHED:
        raw, t = raw_rows(spark, data_dir), utc_instant(cutoff)
        table = VersionedProfiles(spark, scratch_path(spark, "versioned"))
        table.create(cleaning.clean_inspections(raw.where(F.col("loaded_at") < t)))
        later = raw.where(F.col("loaded_at") >= t)
        table.apply(cleaning.clean_inspections(later), maintenance.batch_fingerprint(later))
        _REFRESHED[key] = table
    return _REFRESHED[key]


def refresh_profiles(spark, data_dir, cutoff="2026-07-01 00:00:00"):
    """Profiles of rows loaded before ``cutoff`` (UTC), then the later rows upserted."""
    return refreshed_table(spark, data_dir, cutoff).current()[1].nested(spark).select(*PROFILE_COLUMNS)


def grade_changes(spark, data_dir, cutoff="2026-07-01 00:00:00"):
    """Restaurants whose grades the rows loaded from ``cutoff`` on have changed."""
    table = refreshed_table(spark, data_dir, cutoff)
    return maintenance.grade_changes(spark, table.at(1), table.current()[1])


def stream_list_answers(spark, data_dir, cutoff="2026-07-01 00:00:00"):
    """List requests answered as a stream, from the profiles that were current when each was made."""
    table, folder = refreshed_table(spark, data_dir, cutoff), scratch_path(spark, "answers")
    start_answer_stream(
        spark, table_path(data_dir, "list_requests*"), neighborhoods(spark, data_dir), table,
        {2: dt.datetime.fromisoformat(cutoff).replace(tzinfo=dt.timezone.utc)}, f"{folder}/answers", f"{folder}/checkpoint",
    ).awaitTermination()
    return read_answers(spark, f"{folder}/answers")


def write_profiles_by_borough(spark, data_dir):
    """Store profiles partitioned by borough in a new folder and read them back."""
    target = scratch_path(spark, "by-borough")
    maintenance.write_profiles_by_borough(store(spark, data_dir).nested(spark), target)
    return maintenance.read_profiles_by_borough(spark, target)
