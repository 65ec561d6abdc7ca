"""Column names and types shared by every step of the curation."""

from __future__ import annotations

from pyspark.sql import types as T

# The standard header of a certificate CSV object, in file order.
HEADER_COLUMNS = (
    "certificate_id",
    "uprn",
    "address",
    "postcode",
    "administrative_area",
    "property_type",
    "built_form",
    "total_floor_area",
    "total_floor_area_known",
    "energy_rating",
    "energy_score",
    "habitable_rooms",
    "inspection_date",
    "lodged_at",
    "tenure",
    "notes",
)

# The header line an object must carry to pass the strict header check.
EXPECTED_HEADER = ",".join(HEADER_COLUMNS)

# Position columns that tag every record with where it came from.
SOURCE_COLUMN = "object_key"
POSITION_COLUMN = "row_no"
RECORD_COLUMNS = (SOURCE_COLUMN, POSITION_COLUMN) + HEADER_COLUMNS

AREA = "total_floor_area"
AREA_FLAG = "total_floor_area_known"
UPRN = "uprn"
PROPERTY_TYPE = "property_type"
ADMIN_AREA = "administrative_area"
LODGED_AT = "lodged_at"

# Output routes: route name -> exact property_type value routed there.
ROUTES = {"flats": "flat", "houses": "house"}

# Default sizing rule: an assumed 1 KB per row and a 128 MB target per file.
ROW_BYTES = 1024
TARGET_FILE_MB = 128

RAW_RECORD_SCHEMA = T.StructType(
    [T.StructField(SOURCE_COLUMN, T.StringType()), T.StructField(POSITION_COLUMN, T.LongType())]
    + [T.StructField(c, T.StringType()) for c in HEADER_COLUMNS]
)

# Types of the curated output columns, in header order.
CURATED_TYPES = {c: T.StringType() for c in HEADER_COLUMNS}
CURATED_TYPES[AREA] = T.FloatType()
CURATED_TYPES[AREA_FLAG] = T.IntegerType()

CATALOG_TYPE_NAMES = {T.StringType(): "string", T.FloatType(): "float", T.IntegerType(): "int"}


def curated_output_schema() -> T.StructType:
    """Schema of a route's Parquet output: the header columns with area and flag cast."""
    return T.StructType([T.StructField(c, CURATED_TYPES[c]) for c in HEADER_COLUMNS])
