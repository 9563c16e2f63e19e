"""Cleaning of raw incident records.

The raw record has eleven nullable text fields.  Cleaning parses the event
date and the victim count, drops rows with no valid date and keeps every
other text exactly as delivered (no trimming, case folding or accent
stripping), because spelling variants are evidence that later jobs report.
All steps are narrow column expressions: no shuffle, fully pipelined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidata.functions.parsing import cast_quantity, parse_event_date, strip_ws
from incidata.schema import INCIDENT_FIELDS, MISSING_CATEGORY_LABEL, TEXT_FIELDS


def _as_text(df: DataFrame, name: str) -> Column:
    """A column as nullable text; absent columns become null."""
    if name in df.columns:
        return F.col(name).cast("string")
    return F.lit(None).cast("string")


def clean_incidents(raw: DataFrame, date_parser=parse_event_date, extra=()) -> DataFrame:
    """Clean raw incident records.

    event_date is parsed with `date_parser` (ISO-like by default), rows with a
    null or invalid date are dropped, quantity is cast by `cast_quantity`, and
    the nine descriptive fields keep their exact text.  Columns named in
    `extra` (for example a fetch timestamp or a source line) are carried along
    after the clean columns.  Repeated rows stay repeated.
    """
    parsed = raw.select(
        date_parser(_as_text(raw, "event_date")).alias("event_date"),
        *[_as_text(raw, c).alias(c) for c in TEXT_FIELDS],
        cast_quantity(_as_text(raw, "quantity")).alias("quantity"),
        *[F.col(c) for c in extra],
    )
    return parsed.where(F.col("event_date").isNotNull())


def reject_reason(raw_date: Column, parsed_date: Column) -> Column:
    """Why a row has no usable date: 'missing date' or 'invalid date' (null if valid)."""
    return (
        F.when(parsed_date.isNotNull(), F.lit(None).cast("string"))
        .when(raw_date.isNull() | (F.length(strip_ws(raw_date)) == 0), F.lit("missing date"))
        .otherwise(F.lit("invalid date"))
    )


def extract_rejects(raw: DataFrame) -> DataFrame:
    """Rows that cleaning drops, with all raw values unchanged and the reason.

    Together with `clean_incidents` this accounts for every input row, so a
    load can be reconciled against its source.
    """
    raw_date = _as_text(raw, "event_date")
    reason = reject_reason(raw_date, parse_event_date(raw_date))
    return raw.select(*[_as_text(raw, c).alias(c) for c in INCIDENT_FIELDS], reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def stage_incidents(clean: DataFrame, label: str = MISSING_CATEGORY_LABEL) -> DataFrame:
    """Warehouse staging rows: clean rows with a null category labelled `label`.

    Only null is replaced; an empty or blank text is a value and stays.
    """
    return clean.withColumn("category", F.coalesce(F.col("category"), F.lit(label)))


def raw_value_map(raw: DataFrame, column: str, parser, out_name: str) -> DataFrame:
    """One row per distinct raw value of `column` with what `parser` makes of it.

    Counts are pre-aggregated on the raw text (map-side partial aggregation),
    so the parser runs once per distinct value, not once per row.
    """
    counts = raw.groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw", parser(F.col("raw")).alias(out_name), "rows")


def parse_event_date_map(raw: DataFrame) -> DataFrame:
    """Each distinct raw event-date text with its parsed date (or null) and row count."""
    return raw_value_map(raw, "event_date", parse_event_date, "event_date")


def cast_quantity_map(raw: DataFrame) -> DataFrame:
    """Each distinct raw quantity text with its integer count and row count."""
    return raw_value_map(raw, "quantity", cast_quantity, "quantity")


# Reference SQL (DuckDB dialect) of the clean incidents of `incident_extract`:
# the same date, count and text rules as `clean_incidents`, used by tests.
CLEAN_INCIDENTS_SQL = r"""
WITH t AS (
  SELECT *,
         replace(regexp_replace(event_date, '^\s+|\s+$', '', 'g'), '/', '-') AS d_txt,
         regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS q_txt
  FROM incident_extract
), p AS (
  SELECT *,
    CASE WHEN regexp_matches(d_txt, '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$')
         THEN try_cast(regexp_extract(d_txt, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-'
                       || lpad(regexp_extract(d_txt, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-'
                       || lpad(regexp_extract(d_txt, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE)
    END AS d_val,
    CASE WHEN regexp_matches(q_txt, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN round(try_cast(q_txt AS DOUBLE)) END AS q_val
  FROM t
)
SELECT d_val AS event_date, region_code, region, locality_code, locality, zone, sex, weapon, modality, category,
       CAST(CASE WHEN q_val BETWEEN -2147483648 AND 2147483647 THEN q_val ELSE 1 END AS INTEGER) AS quantity
FROM p
WHERE d_val IS NOT NULL
"""

# Reference SQL (DuckDB dialect) of warehouse staging rows.
STAGED_INCIDENTS_SQL = f"""
SELECT event_date, region_code, region, locality_code, locality, zone, sex, weapon, modality,
       coalesce(category, 'SIN DATO') AS category, quantity
FROM ({CLEAN_INCIDENTS_SQL})
"""
