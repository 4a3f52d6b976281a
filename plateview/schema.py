"""Column names and types of the raw feed, cleaned rows and profiles."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw feed columns in file order; every one is text in the raw table.
RAW_COLUMNS = [
    "camis", "dba", "boro", "building", "street", "zipcode", "phone", "cuisine",
    "inspection_date", "action", "violation_code", "violation_description",
    "critical_flag", "score", "grade", "grade_date", "inspection_type",
    "latitude", "longitude", "nta",
]

RAW_SCHEMA = StructType(
    [StructField(c, StringType()) for c in RAW_COLUMNS]
    + [StructField("loaded_at", TimestampType())]
)

# Header names of the public CSV export, in file order, and our names for them.
CSV_HEADER_TO_COLUMN = {
    "CAMIS": "camis",
    "DBA": "dba",
    "BORO": "boro",
    "BUILDING": "building",
    "STREET": "street",
    "ZIPCODE": "zipcode",
    "PHONE": "phone",
    "CUISINE DESCRIPTION": "cuisine",
    "INSPECTION DATE": "inspection_date",
    "ACTION": "action",
    "VIOLATION CODE": "violation_code",
    "VIOLATION DESCRIPTION": "violation_description",
    "CRITICAL FLAG": "critical_flag",
    "SCORE": "score",
    "GRADE": "grade",
    "GRADE DATE": "grade_date",
    "INSPECTION TYPE": "inspection_type",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "NTA": "nta",
}

CLEAN_SCHEMA = StructType([
    StructField("camis", LongType()),
    StructField("dba", StringType()),
    StructField("boro", StringType()),
    StructField("building", StringType()),
    StructField("street", StringType()),
    StructField("zipcode", StringType()),
    StructField("phone", StringType()),
    StructField("cuisine", StringType()),
    StructField("inspection_date", DateType()),
    StructField("action", StringType()),
    StructField("violation_code", StringType()),
    StructField("violation_description", StringType()),
    StructField("critical_flag", StringType()),
    StructField("score", IntegerType()),
    StructField("grade", StringType()),
    StructField("grade_date", DateType()),
    StructField("inspection_type", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("nta", StringType()),
])

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Fields of one history entry. The two dates lead, so the natural descending
# order of the struct is recency order.
HISTORY_FIELDS = [
    "inspection_date", "grade_date", "action", "violation_code",
    "violation_description", "critical_flag", "score", "inspection_type", "grade",
]

HISTORY_ENTRY = StructType([CLEAN_SCHEMA[f] for f in HISTORY_FIELDS])

# Attributes a profile takes from a restaurant's newest row, in tie-break order.
ATTRIBUTE_COLUMNS = [
    "dba", "boro", "building", "street", "zipcode", "phone", "cuisine", "nta",
    "latitude", "longitude",
]

PROFILE_COLUMNS = [
    "camis", "dba", "boro", "building", "street", "zipcode", "phone", "cuisine",
    "grade", "grade_date", "nta", "latitude", "longitude", "violations",
]

PROFILE_SCHEMA = StructType(
    [CLEAN_SCHEMA[c] for c in PROFILE_COLUMNS if c != "violations"]
    + [StructField("violations", ArrayType(HISTORY_ENTRY, containsNull=False))]
)

# Columns the detail page reads: the whole profile except the neighbourhood.
DETAIL_COLUMNS = [c for c in PROFILE_COLUMNS if c != "nta"]

# Stored document collection: inspection rows after a loader inferred types.
DOCUMENT_SCHEMA = StructType([
    StructField("_id", StringType()),
    StructField("camis", LongType()),
    StructField("dba", StringType()),
    StructField("boro", StringType()),
    StructField("building", StringType()),
    StructField("street", StringType()),
    StructField("zipcode", DoubleType()),
    StructField("phone", DoubleType()),
    StructField("cuisine", StringType()),
    StructField("inspection_date", StringType()),
    StructField("action", StringType()),
    StructField("violation_code", StringType()),
    StructField("violation_description", StringType()),
    StructField("critical_flag", StringType()),
    StructField("score", DoubleType()),
    StructField("grade", StringType()),
    StructField("grade_date", StringType()),
    StructField("inspection_type", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("lat", DoubleType()),
    StructField("lng", DoubleType()),
    StructField("location", StructType([
        StructField("type", StringType()),
        StructField("coordinates", ArrayType(DoubleType())),
    ])),
    StructField("nta", StringType()),
])

NEIGHBORHOOD_SCHEMA = StructType([
    StructField("code", StringType()),
    StructField("name", StringType()),
])

LIST_REQUEST_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("requested_at", TimestampType()),
    StructField("borough", StringType()),
    StructField("cuisine", StringType()),
    StructField("grade", StringType()),
    StructField("neighborhood", StringType()),
    StructField("zipcode", StringType()),
    StructField("search", StringType()),
])

DETAIL_REQUEST_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("requested_at", TimestampType()),
    StructField("camis", StringType()),
])
