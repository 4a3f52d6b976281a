"""End-to-end queries over stored profiles: the result list, its map, and detail reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from plateview.functions import labels as L
from plateview.functions.dates import format_day_first, format_iso
from plateview.operators import geo, search
from plateview.operators.profiles import nest_history, overlay_columns
from plateview.schema import HISTORY_FIELDS

LIST_COLUMNS = [
    "camis", "dba", "boro", "cuisine", "zipcode", "nta", "grade", "list_grade", "badge",
    "grade_label", "display_name", "subtitle", "street_line", "grade_date_text",
]


def select_restaurants(
    profiles: DataFrame,
    neighborhoods: DataFrame,
    borough=None,
    cuisine=None,
    grade=None,
    search_term=None,
    limit: int | None = search.DEFAULT_LIMIT,
    neighborhood=None,
    zipcode=None,
) -> DataFrame:
    """Stored profiles passing the facets and the one-box search, capped by lowest camis.

    ``neighborhood`` and ``zipcode`` are the optional extra facets; the list
    page reads them but leaves them unused, so they default to absent.
    """
    out = search.filter_facets(profiles, borough, cuisine, grade)
    if search._given(neighborhood):
        out = search.filter_neighborhood(out, neighborhoods, neighborhood)
    if search._given(zipcode):
        out = search.filter_zipcode(out, zipcode)
    if search._given(search_term):
        out, _ = search.search_restaurants(out, neighborhoods, search_term)
    return search.cap_results(out, limit)


def list_rows(selected: DataFrame) -> DataFrame:
    """Result-list columns of selected stored profiles: list grade, badge and card text."""
    lg = F.coalesce("list_grade", "grade")
    return selected.select(
        "camis", "dba", "boro", "cuisine", "zipcode", "nta", "grade",
        lg.alias("list_grade"),
        L.grade_badge(lg).alias("badge"),
        L.grade_label(lg).alias("grade_label"),
        L.display_name("dba").alias("display_name"),
        L.subtitle().alias("subtitle"),
        L.street_line().alias("street_line"),
        format_day_first("grade_date").alias("grade_date_text"),
    )


def find_restaurants(profiles: DataFrame, neighborhoods: DataFrame, borough=None, cuisine=None,
                     grade=None, search_term=None, limit: int | None = search.DEFAULT_LIMIT,
                     neighborhood=None, zipcode=None):
    """The restaurant list: facets, one search route, at most ``limit`` rows by lowest camis."""
    return list_rows(select_restaurants(profiles, neighborhoods, borough, cuisine, grade,
                                        search_term, limit, neighborhood, zipcode))


def map_layer(profiles: DataFrame, neighborhoods: DataFrame, borough=None, cuisine=None,
              grade=None, search_term=None, limit: int | None = search.DEFAULT_LIMIT,
              neighborhood=None, zipcode=None, view: Observation | None = None) -> DataFrame:
    """Markers for the result list, built from the capped list, and as a side output the map view over them.

    The view is measured while the markers are computed: once they have been
    written or collected, ``view.get`` has the fields of ``geo.map_bounds``.
    """
    selected = select_restaurants(profiles, neighborhoods, borough, cuisine, grade,
                                  search_term, limit, neighborhood, zipcode)
    rows = selected.withColumn("list_grade", F.coalesce("list_grade", "grade"))
    return geo.markers(rows).observe(view or Observation("map_view"), *geo.bounds_columns())


def format_list_dates(profiles: DataFrame, history: DataFrame) -> DataFrame:
    """Every date of a list result as dd-MM-yyyy text, history dates nested in list order."""
    dates = F.struct(
        format_day_first("inspection_date").alias("inspection_date"),
        format_day_first("grade_date").alias("grade_date"),
    )
    top = profiles.select("camis", format_day_first("grade_date").alias("grade_date"))
    return nest_history(top, history, entry=dates, out="dates")


def result_json(profiles: DataFrame) -> DataFrame:
    """One JSON record per profile (with its nested history) as the list serialises it.

    The grade is the list grade; dates are dd-MM-yyyy text at top level and in
    every history entry; nulls are written, not omitted.
    """
    def entry(v):
        return F.struct(*[
            (format_day_first(v[f]) if f in ("inspection_date", "grade_date") else v[f]).alias(f)
            for f in HISTORY_FIELDS
        ])

    record = F.struct(
        "camis", "dba", "boro", "building", "street", "zipcode", "phone", "cuisine",
        F.coalesce("list_grade", "grade").alias("grade"),
        format_day_first("grade_date").alias("grade_date"),
        "nta", "latitude", "longitude",
        F.transform("violations", entry).alias("violations"),
    )
    return profiles.select("camis", F.to_json(record, {"ignoreNullFields": "false"}).alias("json"))


def pins_json(marker_rows: DataFrame) -> DataFrame:
    """One JSON record per marker, with lat, lng, name, cuisine, grade and camis."""
    record = F.struct("lat", "lng", "name", "cuisine", "grade", "camis")
    return marker_rows.select(
        "camis", F.to_json(record, {"ignoreNullFields": "false"}).alias("json")
    )


def fill_unavailable(profiles: DataFrame, placeholder: str = L.PLACEHOLDER) -> DataFrame:
    """Detail fields a restaurant lacks shown as the placeholder text."""
    o = overlay_columns()
    return profiles.select(
        "camis",
        L.or_placeholder("phone", placeholder).alias("phone"),
        L.or_placeholder("cuisine", placeholder).alias("cuisine"),
        L.or_placeholder(format_iso(o["inspection_date"]), placeholder).alias("inspection_date"),
        L.or_placeholder(o["action"], placeholder).alias("action"),
        L.or_placeholder(o["critical_flag"], placeholder).alias("critical_flag"),
        L.or_placeholder(o["score"], placeholder).alias("score"),
        L.or_placeholder(o["inspection_type"], placeholder).alias("inspection_type"),
    )


def restaurant_report(profiles: DataFrame, placeholder: str = L.PLACEHOLDER) -> DataFrame:
    """The detail header of every restaurant with an id, latest inspection overlaid."""
    o = overlay_columns()
    def ph(c):
        return L.or_placeholder(c, placeholder)

    return profiles.where(F.col("camis").isNotNull()).select(
        "camis", "dba", "boro", "zipcode",
        L.full_address().alias("address"),
        ph("phone").alias("phone"),
        ph("cuisine").alias("cuisine"),
        o["grade"].alias("grade"),
        L.grade_label(o["grade"]).alias("grade_label"),
        L.grade_badge(o["grade"]).alias("badge"),
        format_iso(o["grade_date"]).alias("grade_date"),
        ph(format_iso(o["inspection_date"])).alias("inspection_date"),
        ph(o["action"]).alias("action"),
        ph(o["score"]).alias("score"),
        ph(o["critical_flag"]).alias("critical_flag"),
        ph(o["inspection_type"]).alias("inspection_type"),
        "latitude", "longitude",
    )


def restaurant_history(history: DataFrame, placeholder: str = L.PLACEHOLDER) -> DataFrame:
    """The labelled history of every restaurant with an id, one row per entry in list order."""
    def ph(c):
        return L.or_placeholder(c, placeholder)

    return history.where(F.col("camis").isNotNull()).select(
        "camis", "pos",
        ph(format_iso("inspection_date")).alias("inspection_date"),
        ph("action").alias("action"),
        L.violation_code_label("violation_code", placeholder).alias("code_label"),
        L.violation_description_label("violation_description", "action", placeholder).alias(
            "description_label"
        ),
        ph("critical_flag").alias("critical_flag"),
        L.is_critical("critical_flag").alias("critical"),
        ph("score").alias("score"),
        ph("inspection_type").alias("inspection_type"),
        "grade",
    )
