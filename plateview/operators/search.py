"""Facet filters, the one-box search and result capping over stored profiles.

Facets compare the stored, already normalised columns directly
(``boro = 'BROOKLYN'``), so on a Parquet table they are pushed to the scan.
Arguments are upper-cased with Spark's own ``upper`` on a literal, which
Catalyst folds to a constant, so arguments and data share one case mapping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateview.functions.text import is_py_digits, search_term
from plateview.operators.ranking import ordinal_positions
from plateview.session import broadcast_if_small

DEFAULT_LIMIT = 200
TEXT_FIELDS = ("dba", "street", "boro", "cuisine")
PENDING = "Z"


def _upper_literal(value: str) -> Column:
    return F.upper(F.lit(value))


def _given(value) -> bool:
    """Arguments that are null or empty are absent."""
    return value is not None and value != ""


def filter_borough(profiles: DataFrame, borough: str) -> DataFrame:
    """Profiles whose current borough equals the argument upper-cased (not trimmed)."""
    return profiles.where(F.col("boro") == _upper_literal(borough))


def filter_cuisine(profiles: DataFrame, cuisine: str) -> DataFrame:
    """Profiles whose current cuisine equals the argument upper-cased, as a whole value."""
    return profiles.where(F.col("cuisine") == _upper_literal(cuisine))


def filter_grade(profiles: DataFrame, grade: str) -> DataFrame:
    """Profiles whose latest known grade equals the argument upper-cased."""
    return profiles.where(F.col("grade") == _upper_literal(grade))


def filter_pending(profiles: DataFrame) -> DataFrame:
    """Profiles graded Z or never graded."""
    return profiles.where((F.col("grade") == PENDING) | F.col("grade").isNull())


def filter_grade_request(profiles: DataFrame, grade: str) -> DataFrame:
    """The grade facet as the list applies it: 'z' means pending, any other grade itself."""
    if grade.upper() == PENDING:
        return filter_pending(profiles)
    return filter_grade(profiles, grade)


def filter_facets(profiles: DataFrame, borough=None, cuisine=None, grade=None) -> DataFrame:
    """AND the given facets; null or empty arguments are skipped."""
    out = profiles
    if _given(borough):
        out = filter_borough(out, borough)
    if _given(cuisine):
        out = filter_cuisine(out, cuisine)
    if _given(grade):
        out = filter_grade_request(out, grade)
    return out


def normalized_term(term: str) -> Column:
    """The search term as Spark normalises it: stripped, then upper-cased."""
    return search_term(F.lit(term))


def match_neighborhoods(neighborhoods: DataFrame, term: str) -> DataFrame:
    """Codes (upper-cased) and names of entries whose upper-cased name contains the term.

    The term is stripped and upper-cased; the match is a literal substring, so
    '.' and '-' are ordinary characters and an empty term matches every entry.
    """
    t = normalized_term(term)
    return neighborhoods.where(F.upper("name").contains(t)).select(
        F.upper("code").alias("code"), "name"
    )


def search_zip(profiles: DataFrame, term: str) -> DataFrame:
    """Profiles whose ZIP code equals an all-digit term; any other term matches nothing."""
    t = normalized_term(term)
    return profiles.where(is_py_digits(t) & (F.col("zipcode") == t))


def _nta_in(profiles: DataFrame, codes: DataFrame) -> DataFrame:
    """Profiles whose upper-cased neighbourhood code is one of ``codes.code``."""
    small = broadcast_if_small(codes.select("code").distinct())
    return profiles.join(small, F.upper(profiles["nta"]) == small["code"], "left_semi")


def search_neighborhood(profiles: DataFrame, neighborhoods: DataFrame, term: str) -> DataFrame:
    """Profiles whose neighbourhood code belongs to a name containing the term."""
    return _nta_in(profiles, match_neighborhoods(neighborhoods, term))


def text_match(term: Column, fields=TEXT_FIELDS) -> Column:
    """True when any upper-cased field contains the (normalised) term literally."""
    cond = F.lit(False)
    for f in fields:
        cond = cond | F.coalesce(F.upper(F.col(f)).contains(term), F.lit(False))
    return cond


def search_text(profiles: DataFrame, term: str) -> DataFrame:
    """Profiles whose name, street, borough or cuisine contains the term, ignoring case."""
    return profiles.where(text_match(normalized_term(term)))


def search_route(neighborhoods: DataFrame, term: str) -> str:
    """'zip', 'neighborhood' or 'text': the one route a term takes.

    Deciding needs one fact about the data, whether any neighbourhood name
    contains the term; that is a bounded lookup on the dimension table.
    """
    if term.strip().isdigit():
        return "zip"
    if not match_neighborhoods(neighborhoods, term).isEmpty():
        return "neighborhood"
    return "text"


def search_restaurants(profiles: DataFrame, neighborhoods: DataFrame, term: str):
    """Apply exactly one route for the term; returns ``(matching profiles, route)``.

    The route never falls through: a neighbourhood match hides name matches
    and an empty result stays empty.
    """
    route = search_route(neighborhoods, term)
    if route == "zip":
        return search_zip(profiles, term), route
    if route == "neighborhood":
        return search_neighborhood(profiles, neighborhoods, term), route
    return search_text(profiles, term), route


def filter_neighborhood(profiles: DataFrame, neighborhoods: DataFrame, name: str) -> DataFrame:
    """Profiles in the neighbourhood named exactly ``name`` (ignoring case, not trimmed).

    Names are unique ignoring case, so at most one code matches; an unknown
    name applies no filter.
    """
    codes = neighborhoods.where(F.upper("name") == _upper_literal(name)).select(
        F.upper("code").alias("code")
    )
    if codes.isEmpty():
        return profiles
    return _nta_in(profiles, codes)


def filter_zipcode(profiles: DataFrame, zipcode: str) -> DataFrame:
    """Profiles whose ZIP code equals the argument exactly as text."""
    return profiles.where(F.col("zipcode") == F.lit(zipcode))


def lookup_restaurant(profiles: DataFrame, camis_text: str | None) -> DataFrame:
    """The profile whose id the text names, or no rows for an unknown or malformed id.

    The text, trimmed of spaces, must be an optional sign and ASCII digits
    within 64 bits; leading zeros are allowed.
    """
    camis_id = parse_camis(camis_text)
    if camis_id is None:
        return profiles.limit(0)
    return profiles.where(F.col("camis") == F.lit(camis_id).cast("bigint"))


_INT64 = (-(2**63), 2**63 - 1)


def parse_camis(text: str | None) -> int | None:
    """The id named by a typed path segment, or None (see ``signed_id_to_long``)."""
    if text is None:
        return None
    t = text.strip(" ")
    body = t[1:] if t[:1] in "+-" and t else t
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    value = int(t)
    return value if _INT64[0] <= value <= _INT64[1] else None


def cap_results(profiles: DataFrame, n: int | None = DEFAULT_LIMIT, pos: str | None = None):
    """The ``n`` profiles with the lowest camis, null id last; ``None`` keeps them all.

    With ``pos`` set, adds the 1-based position in that order. A capped list is
    a top-n (each task keeps its own n before a single merge); an uncapped
    numbering uses the range-partitioned ``ordinal_positions``.
    """
    order = F.col("camis").asc_nulls_last()
    if n is None:
        if pos is None:
            return profiles
        return ordinal_positions(profiles, [], [order], out=pos).withColumn(
            pos, F.col(pos).cast("int")
        )
    top = profiles.orderBy(order).limit(n)
    if pos is None:
        return top
    return top.withColumn(pos, F.row_number().over(Window.orderBy(order)).cast("int"))
