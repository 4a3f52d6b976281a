"""Coordinates, borough centroids, map pins, markers and the map view.

Centroids are a fixed five-entry dimension, so they are a literal map
expression: the lookup is a per-row ``element_at`` inside the scan's stage,
with no join and nothing to broadcast.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateview.functions.labels import grade_color
from plateview.functions.text import col_of, nullify_nan

# Fixed map centre of each borough: (latitude, longitude).
BOROUGH_CENTROIDS = {
    "MANHATTAN": (40.7831, -73.9712),
    "QUEENS": (40.7282, -73.7949),
    "BROOKLYN": (40.6782, -73.9442),
    "BRONX": (40.8448, -73.8648),
    "STATEN ISLAND": (40.5795, -74.1502),
}

# Centre of the map when there is nothing to show, and the share of the
# marker span added on every side of the bounding box.
DEFAULT_CENTER = (40.75, -73.99)
BOUNDS_PAD = 0.2

# Marker coordinate sources, in the order a map tries them.
MARKER_LAT_ALIASES = ("lat", "latitude", "LAT", "Latitude")
MARKER_LNG_ALIASES = ("lng", "longitude", "LNG", "Longitude")


def centroid_of(boro: str | Column, centroids=BOROUGH_CENTROIDS) -> Column:
    """Struct (lat, lng) of the upper-cased borough's centroid, null when unknown."""
    m = F.create_map(*chain.from_iterable(
        (F.lit(k), F.struct(F.lit(v[0]).alias("lat"), F.lit(v[1]).alias("lng")))
        for k, v in centroids.items()
    ))
    return F.try_element_at(m, F.upper(col_of(boro)))


def attach_centroid(profiles: DataFrame, centroids=BOROUGH_CENTROIDS) -> DataFrame:
    """Each profile's boro with its centroid coordinates, null for unknown boroughs."""
    c = centroid_of("boro", centroids)
    return profiles.select(
        "camis", "boro", c["lat"].alias("centroid_lat"), c["lng"].alias("centroid_lng")
    )


def imputed_position(centroids=BOROUGH_CENTROIDS) -> dict[str, Column]:
    """Own coordinates when both are known, otherwise both from the borough centroid."""
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    c = centroid_of("boro", centroids)
    return {
        "lat": F.when(both, F.col("latitude")).otherwise(c["lat"]),
        "lng": F.when(both, F.col("longitude")).otherwise(c["lng"]),
        "imputed": ~both & c.isNotNull(),
    }


def impute_coordinates(profiles: DataFrame, centroids=BOROUGH_CENTROIDS) -> DataFrame:
    """Each profile's lat and lng after centroid imputation, and whether it was imputed."""
    p = imputed_position(centroids)
    return profiles.select("camis", *[v.alias(k) for k, v in p.items()])


def drop_unlocated(positions: DataFrame) -> DataFrame:
    """Keep rows with both coordinates; zero coordinates stay."""
    return positions.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())


def project_pins(located: DataFrame) -> DataFrame:
    """The six pin fields; missing text becomes '' and the name keeps its '**'.

    ``located`` carries lat, lng, dba, cuisine, list_grade and camis.
    """
    return located.select(
        F.col("lat").cast("double").alias("lat"),
        F.col("lng").cast("double").alias("lng"),
        F.coalesce("dba", F.lit("")).alias("name"),
        F.coalesce("cuisine", F.lit("")).alias("cuisine"),
        F.coalesce("list_grade", F.lit("")).alias("grade"),
        "camis",
    )


def markers(results: DataFrame, centroids=BOROUGH_CENTROIDS) -> DataFrame:
    """Coloured markers for result rows carrying latitude, longitude, boro, dba,
    cuisine and list_grade: impute, drop unlocated, drop zero coordinates."""
    p = imputed_position(centroids)
    located = results.withColumns({"lat": p["lat"], "lng": p["lng"]})
    placed = located.where(
        F.col("lat").isNotNull() & F.col("lng").isNotNull()
        & (F.col("lat") != 0) & (F.col("lng") != 0)
    )
    pins = project_pins(placed)
    return pins.select(
        "camis", "lat", "lng", "name", "cuisine", "grade", grade_color("grade").alias("color")
    )


def _usable(c: Column) -> Column:
    """A coordinate a map can place: not null, not NaN and not zero."""
    v = nullify_nan(c)
    return F.when(v != 0, v)


def valid_markers(docs: DataFrame) -> DataFrame:
    """Stored documents that yield both coordinates, from plain, alias or GeoJSON fields.

    Null, NaN and 0 fall through to the next source; GeoJSON points are [lng, lat].
    """
    cols = docs.columns
    mapping = {name: f"_c{i}" for i, name in enumerate(cols)}
    renamed = docs.toDF(*mapping.values())
    geo = F.col(mapping["location"]) if "location" in mapping else None

    def pick(aliases, index):
        sources = [_usable(F.col(mapping[a])) for a in aliases if a in mapping]
        if geo is not None:
            sources.append(_usable(F.try_element_at(geo["coordinates"], F.lit(index))))
        return F.coalesce(*sources) if sources else F.lit(None).cast("double")

    out = renamed.select(
        F.col(mapping["_id"]).alias("_id"),
        F.col(mapping["camis"]).alias("camis"),
        pick(MARKER_LAT_ALIASES, 2).alias("lat"),
        pick(MARKER_LNG_ALIASES, 1).alias("lng"),
    )
    return out.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())


def bounds_columns(pad: float = BOUNDS_PAD, center=DEFAULT_CENTER) -> list[Column]:
    """Aggregate expressions of the padded view over columns lat and lng."""
    n = F.count(F.lit(1))
    lo_lat, hi_lat = F.min("lat"), F.max("lat")
    lo_lng, hi_lng = F.min("lng"), F.max("lng")
    span_lat, span_lng = hi_lat - lo_lat, hi_lng - lo_lng
    south, north = lo_lat - pad * span_lat, hi_lat + pad * span_lat
    west, east = lo_lng - pad * span_lng, hi_lng + pad * span_lng
    return [
        n.cast("long").alias("marker_count"),
        south.alias("south"),
        north.alias("north"),
        west.alias("west"),
        east.alias("east"),
        F.coalesce((south + north) / 2, F.lit(center[0])).alias("center_lat"),
        F.coalesce((west + east) / 2, F.lit(center[1])).alias("center_lng"),
    ]


def map_bounds(markers_df: DataFrame, pad: float = BOUNDS_PAD, center=DEFAULT_CENTER) -> DataFrame:
    """Exactly one row: marker count, padded box, and its centre or the default centre."""
    return markers_df.agg(*bounds_columns(pad, center))
