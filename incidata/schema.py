"""Column names and schemas shared by every module."""

from pyspark.sql import types as T

# The eleven working field names of an incident record, in export order.
INCIDENT_FIELDS = (
    "event_date",
    "region_code",
    "region",
    "locality_code",
    "locality",
    "zone",
    "sex",
    "weapon",
    "modality",
    "category",
    "quantity",
)

# Columns that are carried through cleaning with their exact text.
TEXT_FIELDS = INCIDENT_FIELDS[1:10]

# Header names of the published CSV export, in order, mapped to working names.
# Note the leading space of " MODALITY", which the export really carries.
EXPORT_HEADER_MAP = {
    "EVENT DATE": "event_date",
    "REGION CODE": "region_code",
    "REGION": "region",
    "LOCALITY CODE": "locality_code",
    "LOCALITY": "locality",
    "ZONE": "zone",
    "SEX": "sex",
    "WEAPON": "weapon",
    " MODALITY": "modality",
    "CATEGORY": "category",
    "QUANTITY": "quantity",
}

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in INCIDENT_FIELDS])

FEED_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields) + [T.StructField("fetched_at", T.TimestampType(), True)]
)

CLEAN_SCHEMA = T.StructType(
    [T.StructField("event_date", T.DateType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in TEXT_FIELDS]
    + [T.StructField("quantity", T.IntegerType(), False)]
)

# Label given to a missing legal characterisation in warehouse staging.
MISSING_CATEGORY_LABEL = "SIN DATO"
