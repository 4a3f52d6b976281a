"""From raw feed rows or stored documents to typed, cleaned inspection rows.

All rules are per-row Column expressions, so cleaning is a single narrow
projection that Spark fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from plateview.functions.dates import DAY_FIRST, parse_day_first
from plateview.functions.text import (
    MISSING_TOKENS,
    ascii_digits_to_long,
    decimal_to_double,
    digits_to_int,
    integral_text,
    normalize_category,
    nullify_nan,
    nullify_token,
    strip_point_zero,
)
from plateview.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS

CATEGORY_COLUMNS = ("boro", "cuisine", "grade")
DATE_COLUMNS = ("inspection_date", "grade_date")

# Alias names loaders have used for coordinates, in order of preference.
LATITUDE_ALIASES = ("Latitude", "LAT", "lat", "latitude")
LONGITUDE_ALIASES = ("Longitude", "LNG", "lng", "longitude")


def normalize_categories(rows: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Trim and upper-case borough, cuisine and grade; every other column is untouched."""
    return rows.withColumns({c: normalize_category(c) for c in columns})


def parse_dates(rows: DataFrame, fmt: str = DAY_FIRST, columns=DATE_COLUMNS) -> DataFrame:
    """Parse the day-first dates in place; a bad date becomes null and the row stays."""
    return rows.withColumns({c: parse_day_first(c, fmt) for c in columns})


def nullify_missing(rows: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Turn missing-value tokens in text columns and NaN in double columns into null.

    Other columns, nested ones included, are unchanged.
    """
    repl = {}
    for f in rows.schema.fields:
        if isinstance(f.dataType, StringType):
            repl[f.name] = nullify_token(F.col(f"`{f.name}`"), tokens)
        elif isinstance(f.dataType, DoubleType):
            repl[f.name] = nullify_nan(F.col(f"`{f.name}`"))
    return rows.withColumns(repl)


def _clean_text_fields(tokens=MISSING_TOKENS, typed=frozenset()) -> dict[str, Column]:
    """Cleaning rules of the raw text columns, as expressions over the raw names.

    Columns named in ``typed`` already hold numbers (a loader stored the id as
    a bigint or coordinates as doubles); they keep their value, NaN aside.
    """
    t = {c: nullify_token(c, tokens) for c in RAW_COLUMNS}
    # The rules of all columns together make code that the JVM compiles badly. A function with
    # a lambda among them makes Spark split that code into small methods.
    missing = F.exists(F.array(*map(F.lit, tokens)).cast("array<string>"), lambda token: token == F.trim("nta"))
    t["nta"] = F.when(~missing, F.col("nta"))
    out = dict(t)
    out["camis"] = ascii_digits_to_long(t["camis"])
    for c in CATEGORY_COLUMNS:
        out[c] = normalize_category(t[c])
    for c in DATE_COLUMNS:
        out[c] = parse_day_first(t[c])
    out["zipcode"] = strip_point_zero(t["zipcode"])
    out["phone"] = strip_point_zero(t["phone"])
    out["score"] = digits_to_int(strip_point_zero(t["score"]))
    out["latitude"] = decimal_to_double(t["latitude"])
    out["longitude"] = decimal_to_double(t["longitude"])
    for c in typed:
        out[c] = nullify_nan(c) if c in ("latitude", "longitude") else F.col(c)
    return out


def clean_inspections(raw: DataFrame, tokens=MISSING_TOKENS, keep=()) -> DataFrame:
    """Typed, cleaned rows from raw feed rows, one per input row, duplicates kept.

    Tokens become null; the id becomes a bigint when it is ASCII digits; borough,
    cuisine and grade are trimmed and upper-cased; dates are parsed day first;
    ZIP code, phone and score lose a trailing '.0' and the score becomes an int;
    coordinates become doubles when they are decimal numbers. Columns named in
    ``keep`` follow unchanged.
    """
    kinds = {f.name: f.dataType for f in raw.schema.fields}
    typed = frozenset(
        c for c in ("camis", "latitude", "longitude")
        if c in kinds and not isinstance(kinds[c], StringType)
    )
    rules = _clean_text_fields(tokens, typed)
    return raw.select(*[rules[c].cast(CLEAN_SCHEMA[c].dataType).alias(c) for c in CLEAN_COLUMNS], *keep)


def zipcode_text(docs: DataFrame) -> DataFrame:
    """Digit text of the ZIP code and phone a loader stored as doubles, and the int score."""
    return docs.select(
        "_id",
        integral_text(nullify_nan("zipcode")).alias("zipcode_text"),
        integral_text(nullify_nan("phone")).alias("phone_text"),
        nullify_nan("score").try_cast("int").alias("score_int"),
    )


def _alias_columns(columns: list[str], aliases) -> list[str]:
    """The alias names present in ``columns``, matched exactly, case included."""
    return [a for a in aliases if a in columns]


def _by_position(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename every column to a positional name, so names that differ only in
    case can be told apart; returns the renamed frame and the name map."""
    mapping = {name: f"_c{i}" for i, name in enumerate(df.columns)}
    return df.toDF(*mapping.values()), mapping


def resolve_coordinates(docs: DataFrame, keep=("_id",)) -> DataFrame:
    """lat and lng from the first alias column holding a non-null, non-NaN value.

    Latitude aliases are tried as Latitude, LAT, lat, latitude and longitude as
    Longitude, LNG, lng, longitude; only names present in the frame count.
    """
    cols = docs.columns
    renamed, m = _by_position(docs)

    def pick(aliases):
        present = _alias_columns(cols, aliases)
        if not present:
            return F.lit(None).cast("double")
        return F.coalesce(*[nullify_nan(F.col(m[a])) for a in present])

    return renamed.select(
        *[F.col(m[k]).alias(k) for k in keep],
        pick(LATITUDE_ALIASES).alias("lat"),
        pick(LONGITUDE_ALIASES).alias("lng"),
    )


def documents_to_clean_rows(docs: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Bring stored documents to the cleaned inspection-row form.

    Tokens and NaN become null first. The ZIP code and phone become digit text,
    the score an int; text follows the feed rules. latitude is the first non-null
    of lat, latitude and the second element of location.coordinates, longitude
    the first non-null of lng, longitude and the first element. Zero is a value.
    """
    d = nullify_missing(docs, tokens)
    coords = F.col("location.coordinates")
    rules = {
        "camis": F.col("camis"),
        "zipcode": integral_text("zipcode"),
        "phone": integral_text("phone"),
        "score": F.col("score").try_cast("int"),
        "latitude": F.coalesce(F.col("lat"), F.col("latitude"), nullify_nan(F.try_element_at(coords, F.lit(2)))),
        "longitude": F.coalesce(F.col("lng"), F.col("longitude"), nullify_nan(F.try_element_at(coords, F.lit(1)))),
    }
    for c in CATEGORY_COLUMNS:
        rules[c] = normalize_category(c)
    for c in DATE_COLUMNS:
        rules[c] = parse_day_first(c)
    return d.select(*[(rules[c] if c in rules else F.col(c)).alias(c) for c in CLEAN_COLUMNS])


def recency_key(prefix: str = "") -> list[Column]:
    """Sort keys of recency order: inspection date, then grade date, newest first, nulls last."""
    return [
        F.col(f"{prefix}inspection_date").desc_nulls_last(),
        F.col(f"{prefix}grade_date").desc_nulls_last(),
    ]
