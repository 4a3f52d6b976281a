"""Answering whole logs of list and detail requests with joins, not loops.

A list request is a predicate over profiles (facets AND one search route)
followed by "the 200 lowest ids". Evaluating each request on its own would
scan every profile per request; joining requests to profiles on a condition
would be a cross product. Instead every request is reduced to an equi-join
key and every profile emits the keys it satisfies:

* the search part becomes ``term`` (null without a search), matched through
  ZIP equality, neighbourhood codes, or the q-grams of the searchable texts;
* each facet is either absent or an exact value, so a request carries a
  presence ``mask`` and its facet values, with '' for an absent facet, and a
  candidate profile emits, for each mask in use with its term, its own values
  where the mask has the facet and '' elsewhere.

All candidates of one key satisfy exactly that key's predicate, so the 200
lowest ids of a key are its answer. Profiles are therefore searched in ranges of
ids that grow from one to the next, each only for the keys that the ranges before
have not filled: a common key ends with the first range, and only rare ones, which
have few results, are looked for among all profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateview.functions.labels import grade_color
from plateview.functions.text import is_py_digits, search_term, signed_id_to_long
from plateview.operators.geo import bounds_columns, imputed_position, DEFAULT_CENTER
from plateview.operators.search import DEFAULT_LIMIT, PENDING, TEXT_FIELDS
from plateview.operators.textmatch import substring_matches
from plateview.session import broadcast_if_small, checkpoint_root, join_null_safe, scratch_path

FACETS = ("b", "c", "g", "n", "z")
KEY = ["term", "mask", "kb", "kc", "kg", "kn", "kz"]
# Profiles in the first range of ids that is searched, and how much more each next range goes to.
FIRST_RANGE = 20_000
RANGE_GROWTH = 8


def _present(c: str) -> Column:
    v = F.col(c)
    return F.when(v.isNotNull() & (v != ""), v)


def request_arguments(requests: DataFrame, neighborhoods: DataFrame,
                      all_facets: bool = False) -> DataFrame:
    """Per request: the normalised term and facet values, null when absent.

    Facets are upper-cased but not trimmed; the search is stripped and
    upper-cased. With ``all_facets`` the neighbourhood facet becomes the code
    of the neighbourhood named exactly (ignoring case) by the argument, and
    stays absent when no name matches; the ZIP facet is compared as typed.
    """
    args = requests.select(
        "request_id",
        F.upper(_present("borough")).alias("b"),
        F.upper(_present("cuisine")).alias("c"),
        F.upper(_present("grade")).alias("g"),
        search_term(_present("search")).alias("term"),
        (F.upper(_present("neighborhood")) if all_facets else F.lit(None).cast("string"))
        .alias("n_name"),
        (_present("zipcode") if all_facets else F.lit(None).cast("string")).alias("z"),
    )
    if not all_facets:
        return args.withColumn("n", F.lit(None).cast("string")).drop("n_name")
    names = broadcast_if_small(
        neighborhoods.select(F.upper("name").alias("n_name"), F.upper("code").alias("n"))
    )
    return args.join(names, "n_name", "left").drop("n_name")


def _with_key(args: DataFrame) -> DataFrame:
    """Add the presence mask and the facet key columns of each request."""
    mask = sum(
        (F.when(F.col(f).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(FACETS)),
        F.lit(0),
    )
    return args.withColumn("mask", mask).withColumns(
        {f"k{f}": F.coalesce(F.col(f), F.lit("")) for f in FACETS}
    )


def profile_texts(profiles: DataFrame) -> DataFrame:
    """One row per profile and searchable field: camis and the upper-cased text."""
    return profiles.select(
        "camis", F.explode(F.array(*[F.upper(F.col(f)) for f in TEXT_FIELDS])).alias("text")
    )


def term_routes(terms: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """``(term, route, code)`` for each distinct term, written as a checkpoint.

    The route is 'zip' for an all-digit term, else 'neighborhood' when some
    name contains it (one row per matching code), else 'text' (code null). The
    table has a row per term and matching code, far fewer rows than requests,
    and is used three times, so it is computed once.
    """
    distinct = terms.select("term").where(F.col("term").isNotNull()).distinct()
    digits = is_py_digits("term")
    names = neighborhoods.select(F.upper("code").alias("code"), F.upper("name").alias("text"))
    codes = substring_matches(distinct.where(~digits), names, "code")
    routed = distinct.join(codes, "term", "left").select(
        "term",
        F.when(digits, "zip").when(F.col("code").isNotNull(), "neighborhood")
        .otherwise("text").alias("route"),
        F.when(~digits, F.col("code")).alias("code"),
    )
    checkpoint_root(terms.sparkSession)
    return routed.checkpoint(eager=True)


def search_candidates(profiles: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct ``(term, camis)`` for every term of ``term_routes`` and every profile its route finds."""
    p = profiles.select("camis", "zipcode", "nta", *TEXT_FIELDS)

    zip_terms = routes.where(F.col("route") == "zip").select("term")
    by_zip = zip_terms.join(p.select("camis", F.col("zipcode").alias("term")), "term")

    nbh_codes = routes.where(F.col("route") == "neighborhood").select("term", "code")
    by_nbh = nbh_codes.join(p.select("camis", F.upper("nta").alias("code")), "code").select(
        "term", "camis"
    )

    text_terms = routes.where(F.col("route") == "text").select("term")
    by_text = substring_matches(text_terms, profile_texts(p), "camis")

    # Each term takes one route and each route yields distinct pairs.
    return by_zip.unionByName(by_nbh).unionByName(by_text)


def _facet_columns(profiles: DataFrame) -> DataFrame:
    """Id and facet values: all that every candidate carries."""
    return profiles.select(
        "camis",
        F.col("boro").alias("vb"),
        F.col("cuisine").alias("vc"),
        F.coalesce("grade", F.lit(PENDING)).alias("vg"),
        F.upper("nta").alias("vn"),
        F.col("zipcode").alias("vz"),
    )


def _display_columns(profiles: DataFrame) -> DataFrame:
    """List grade and marker fields, added to the results that are left after the cap."""
    pos = imputed_position()
    placed = (pos["lat"].isNotNull() & pos["lng"].isNotNull()
              & (pos["lat"] != 0) & (pos["lng"] != 0))
    lg = F.coalesce("list_grade", "grade")
    return profiles.select(
        "camis",
        lg.alias("list_grade"),
        pos["lat"].alias("lat"),
        pos["lng"].alias("lng"),
        F.coalesce("dba", F.lit("")).alias("name"),
        F.coalesce("cuisine", F.lit("")).alias("pin_cuisine"),
        F.coalesce(lg, F.lit("")).alias("pin_grade"),
        grade_color(lg).alias("color"),
        placed.alias("placed"),
    )


def _expand_keys(candidates: DataFrame, keyed: DataFrame) -> DataFrame:
    """Each candidate of a term once for every mask in use with it, with the key that it satisfies."""
    masks = keyed.groupBy("term").agg(F.collect_set("mask").alias("masks"))
    expanded = join_null_safe(candidates, masks, ["term"]).select(*candidates.columns, F.explode("masks").alias("mask"))
    has = lambda i: F.col("mask").bitwiseAND(F.lit(1 << i)) != 0
    return expanded.withColumns({f"k{f}": F.when(has(i), F.col(f"v{f}")).otherwise(F.lit("")) for i, f in enumerate(FACETS)})


def id_ranges(profiles: DataFrame, first: int = FIRST_RANGE) -> list[Column]:
    """Conditions that cut profiles into ranges of ascending ids, null last; the first has about ``first`` of them."""
    count, shares = profiles.count(), []
    while first < count:
        shares.append(first / count)
        first *= RANGE_GROWTH
    cuts = sorted({int(cut) for cut in profiles.approxQuantile("camis", shares, 0.001)}) if shares else []
    camis = F.col("camis")
    if not cuts:
        return [F.lit(True)]
    between = [(camis > low) & (camis <= high) for low, high in zip(cuts, cuts[1:])]
    return [camis <= cuts[0], *between, camis.isNull() | (camis > cuts[-1])]


def _lowest_ids(keys: DataFrame, profiles: DataFrame, routes: DataFrame, limit: int) -> DataFrame:
    """``(key, camis)``: the ``limit`` lowest ids among ``profiles`` that satisfy each of ``keys``."""
    facets = _facet_columns(profiles)
    found = search_candidates(profiles, routes.join(keys.select("term").distinct(), "term", "left_semi"))
    searched = join_null_safe(found, facets, ["camis"])
    unsearched = facets.select(F.lit(None).cast("string").alias("term"), *facets.columns)
    expanded = _expand_keys(searched.unionByName(unsearched), keys).select("camis", *KEY)
    asked = join_null_safe(expanded, broadcast_if_small(keys), KEY).select("key", "camis")
    return _numbered(asked, limit).drop("pos")


def _numbered(found: DataFrame, limit: int) -> DataFrame:
    per_key = Window.partitionBy("key").orderBy(F.col("camis").asc_nulls_last())
    return found.withColumn("pos", F.row_number().over(per_key)).where(F.col("pos") <= limit)


def lowest_ids(keys: DataFrame, profiles: DataFrame, routes: DataFrame, limit: int, first: int = FIRST_RANGE) -> DataFrame:
    """``(key, camis, pos)``: the ``limit`` lowest ids of all profiles that satisfy each of ``keys``, numbered from 1.

    The results of each range of ids are stored, since they tell which keys go on to the next.
    """
    ranges, left, found = id_ranges(profiles, first), keys, None
    for within in ranges:
        lowest = _lowest_ids(left, profiles.where(within), routes, limit)
        if len(ranges) > 1:
            path = scratch_path(keys.sparkSession, "lowest-ids")
            lowest.write.parquet(path)
            lowest = keys.sparkSession.read.parquet(path)
        found = lowest if found is None else found.union(lowest)
        if within is not ranges[-1]:
            full = found.groupBy("key").agg(F.count("*").alias("results")).where(F.col("results") >= limit)
            left = keys.join(full, "key", "left_anti")
    return _numbered(found, limit)


def list_request_results(requests: DataFrame, profiles: DataFrame, neighborhoods: DataFrame,
                         all_facets: bool = False, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Per request and result restaurant: ``request_id, pos, camis, list_grade`` and marker fields.

    ``pos`` is 1 for the lowest camis, null camis last; at most ``limit`` rows
    per request. Requests with equal arguments get equal results.
    """
    keyed = _with_key(request_arguments(requests, neighborhoods, all_facets))
    routes = term_routes(keyed.select("term"), neighborhoods)
    # Written once, since the numbers may differ when they are computed again.
    keys = keyed.select(*KEY).distinct().withColumn("key", F.monotonically_increasing_id()).checkpoint(eager=True)
    top = join_null_safe(lowest_ids(keys, profiles, routes, limit), _display_columns(profiles), ["camis"])

    req = join_null_safe(keyed.select("request_id", *KEY), keys, KEY).select("request_id", "key")
    return req.join(top, "key").select(
        "request_id", F.col("pos").cast("int").alias("pos"), "camis", "list_grade",
        "lat", "lng", "name", "pin_cuisine", "pin_grade", "color", "placed",
    )


def answer_list_requests(requests: DataFrame, profiles: DataFrame, neighborhoods: DataFrame,
                         all_facets: bool = False, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """``request_id, pos, camis, list_grade`` for every logged list request."""
    return list_request_results(requests, profiles, neighborhoods, all_facets, limit).select(
        "request_id", "pos", "camis", "list_grade"
    )


def request_hot_keys(requests: DataFrame, profiles: DataFrame, neighborhoods: DataFrame, index=None) -> DataFrame:
    """``(borough, cuisine, grade, search, requests, results)`` for each set of arguments: how often it was asked for
    and how many restaurants it finds without the cap.

    Restaurants are counted by ZIP code, neighbourhood and facet values first,
    and the searches that go by those take the counts; only text searches are
    matched with single restaurants. Arguments are normalised as for the list,
    and null where absent.
    """
    keyed = _with_key(request_arguments(requests, neighborhoods))
    facets = _facet_columns(profiles)
    values = [f"v{f}" for f in FACETS]
    totals = facets.groupBy(*values).agg(F.count("*").alias("found"))
    routes = term_routes(keyed.select("term"), neighborhoods)
    by_route = lambda route: routes.where(F.col("route") == route)
    all_of_them = totals.withColumn("term", F.lit(None).cast("string"))
    by_zip = totals.join(by_route("zip").select("term"), F.col("vz") == F.col("term"))
    by_code = totals.join(by_route("neighborhood").select("term", "code"), F.col("vn") == F.col("code")).drop("code")
    grams, freq = index if index is not None else (None, None)
    matched = substring_matches(by_route("text").select("term"), profile_texts(profiles), "camis", index=grams, freq=freq)
    by_text = join_null_safe(matched, facets, ["camis"]).withColumn("found", F.lit(1).cast("long")).drop("camis")

    parts = [part.select("term", "found", *values) for part in (all_of_them, by_zip, by_code, by_text)]
    found = _expand_keys(parts[0].union(parts[1]).union(parts[2]).union(parts[3]), keyed).groupBy(*KEY).agg(F.sum("found").alias("found"))
    asked = keyed.groupBy("b", "c", "g", *KEY).agg(F.count("*").alias("requests"))
    return join_null_safe(asked, found, KEY, "left").select(
        F.col("b").alias("borough"), F.col("c").alias("cuisine"), F.col("g").alias("grade"), F.col("term").alias("search"),
        "requests", F.coalesce("found", F.lit(0)).alias("results"),
    )


def markers_of_results(results: DataFrame) -> DataFrame:
    """Markers of ``list_request_results`` rows: those with a non-zero position."""
    return results.where("placed").select(
        "request_id", "camis", "lat", "lng", F.col("pin_grade").alias("grade"), "color"
    )


def bounds_list_requests(requests: DataFrame, markers: DataFrame) -> DataFrame:
    """One row per request with the padded view of its markers, or the default centre."""
    per_request = markers.groupBy("request_id").agg(*bounds_columns())
    ids = requests.select("request_id")
    j = ids.join(per_request, "request_id", "left")
    return j.select(
        "request_id",
        F.coalesce("marker_count", F.lit(0)).cast("long").alias("marker_count"),
        "south", "north", "west", "east",
        F.coalesce("center_lat", F.lit(DEFAULT_CENTER[0])).alias("center_lat"),
        F.coalesce("center_lng", F.lit(DEFAULT_CENTER[1])).alias("center_lng"),
    )


def answer_detail_requests(requests: DataFrame, report: DataFrame) -> DataFrame:
    """Per logged detail request: the parsed id, whether it was found, and header fields."""
    parsed = requests.select("request_id", signed_id_to_long("camis").alias("camis_id"))
    r = report.select("camis", "dba", "grade", "badge", "address", "phone", "inspection_date")
    j = parsed.join(r, parsed["camis_id"] == r["camis"], "left")
    return j.select(
        "request_id", "camis_id", r["camis"].isNotNull().alias("found"),
        "dba", "grade", "badge", "address", "phone", "inspection_date",
    )
