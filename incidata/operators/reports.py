"""Victim-total reports over clean incident rows.

Every report sums `quantity` (repeated rows all count) over two group keys.
Group keys are exact texts: spelling variants are separate groups and null
is a group of its own.  Aggregation is a partial (map-side) hash aggregate
followed by one shuffle on the group keys; top-k reports end in
`TakeOrderedAndProject`, so only k rows per partition reach the final task.
Ties are broken by the group keys in code-point order with nulls last, which
makes every report deterministic.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidata.operators.ordering import asc_nulls_last
from incidata.session import reliable_checkpoint


def sum_by(clean: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Sum of quantity per group, as a 64-bit `total`."""
    return clean.groupBy(*keys).agg(F.sum(F.col("quantity").cast("long")).alias("total"))


def top_k(totals: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The k groups with the largest total, ties by keys ascending, nulls last."""
    return totals.orderBy(F.col("total").desc(), *asc_nulls_last(*keys)).limit(k)


def region_year_totals(clean: DataFrame) -> DataFrame:
    """Total per (region name, year); newest year first, then largest total."""
    totals = sum_by(clean, [F.col("region"), F.year("event_date").alias("year")])
    return totals.orderBy(F.col("year").desc(), F.col("total").desc(), F.col("region").asc_nulls_last())


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Total per calendar month in time order; months without rows are absent."""
    totals = sum_by(clean, [F.year("event_date").alias("year"), F.month("event_date").alias("month")])
    return totals.orderBy("year", "month")


def top_weapon_zone(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k (weapon, zone) combinations with the most victims."""
    return top_k(sum_by(clean, ["weapon", "zone"]), ["weapon", "zone"], k)


def top_localities(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k (locality name, region name) groups with the most victims."""
    return top_k(sum_by(clean, ["locality", "region"]), ["locality", "region"], k)


def top_sex_modality(clean: DataFrame, k: int = 15) -> DataFrame:
    """The k (sex, modality) combinations with the most victims."""
    return top_k(sum_by(clean, ["sex", "modality"]), ["sex", "modality"], k)


@dataclass(frozen=True)
class ReportSpec:
    """A named report: how to compute it, its two keys and its row order."""

    build: object
    keys: tuple[str, str]
    order: tuple

    def ordering(self) -> list[Column]:
        return [o() for o in self.order]


def _desc(name):
    return lambda: F.col(name).desc()


def _asc(name):
    return lambda: F.col(name).asc_nulls_last()


REGION_YEAR = ReportSpec(region_year_totals, ("region", "year"), (_desc("year"), _desc("total"), _asc("region")))
WEAPON_ZONE = ReportSpec(top_weapon_zone, ("weapon", "zone"), (_desc("total"), _asc("weapon"), _asc("zone")))
MONTHLY = ReportSpec(monthly_trend, ("year", "month"), (_asc("year"), _asc("month")))
LOCALITIES = ReportSpec(top_localities, ("locality", "region"), (_desc("total"), _asc("locality"), _asc("region")))
SEX_MODALITY = ReportSpec(top_sex_modality, ("sex", "modality"), (_desc("total"), _asc("sex"), _asc("modality")))

REPORTS = {
    "region_year_totals": REGION_YEAR,
    "top_weapon_zone": WEAPON_ZONE,
    "monthly_trend": MONTHLY,
    "top_localities": LOCALITIES,
    "top_sex_modality": SEX_MODALITY,
}


def report_records(report: DataFrame, spec: ReportSpec) -> DataFrame:
    """A report as positioned records: position, key_1, key_2 (text), total.

    Numbers become plain decimal digits; null stays null.  Positions follow
    the report's stated order.  A report holds one row per group of two
    attributes (or its top k), so its size is bounded by the attribute
    domains, not by the number of incidents; one ordered window numbers it.
    """
    k1, k2 = spec.keys
    numbered = report.withColumn("position", F.row_number().over(Window.orderBy(*spec.ordering())))
    return numbered.select(
        F.col("position").cast("int").alias("position"),
        F.col(k1).cast("string").alias("key_1"),
        F.col(k2).cast("string").alias("key_2"),
        F.col("total").cast("long").alias("total"),
    )


def report_page(records: DataFrame, page: int = 1, size: int = 20) -> DataFrame:
    """Rows page*size+1 .. page*size+size of positioned report records."""
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    first = page * size + 1
    return records.where(F.col("position").between(first, first + size - 1)).orderBy("position")




FLAT_RUN = (
    ("region_year", REGION_YEAR, None),
    ("weapon_zone", WEAPON_ZONE, 10),
    ("monthly", MONTHLY, None),
    ("localities", LOCALITIES, 20),
)


def reports_in_one_pass(clean: DataFrame, run=FLAT_RUN) -> DataFrame:
    """Several two-key reports from one scan and one shuffle.

    A grouping-sets aggregate computes every report's totals together (the
    rows are expanded once per report inside the map stage, then partially
    aggregated), `grouping_id` tells the reports apart, and each report is
    then ordered, cut to its top k if it has one, and numbered.  Returns
    (report, position, key_1, key_2, total).
    """
    columns = []
    for _, spec, _ in run:
        for k in spec.keys:
            if k not in columns:
                columns.append(k)
    derived = {"year": F.year("event_date"), "month": F.month("event_date")}
    slim = clean.select(
        *[derived[c].alias(c) if c in derived else F.col(c) for c in columns],
        F.col("quantity").cast("long").alias("quantity"),
    )
    sets = [list(spec.keys) for _, spec, _ in run]
    # Checkpointed: else each report's filter would be pushed below an aggregate of its own.
    agg = reliable_checkpoint(slim.groupingSets(sets, *columns).agg(F.sum("quantity").alias("total"), F.grouping_id().alias("_gid")))

    def gid(keys) -> int:
        return sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in keys)

    out = None
    for name, spec, k in run:
        one = agg.where(F.col("_gid") == gid(spec.keys)).select(*spec.keys, "total")
        if k is not None:
            one = one.orderBy(*spec.ordering()).limit(k)
        records = report_records(one, spec).select(F.lit(name).alias("report"), "*")
        out = records if out is None else out.unionByName(records)
    return out


def _with_clean(body: str) -> str:
    from incidata.operators.cleaning import CLEAN_INCIDENTS_SQL

    return f"WITH clean AS ({CLEAN_INCIDENTS_SQL})\n{body}"


# Reference SQL (DuckDB dialect) of each report over the clean incidents.
_REGION_YEAR_BODY = (
    "SELECT region, CAST(year(event_date) AS INTEGER) AS year, CAST(sum(quantity) AS BIGINT) AS total "
    "FROM clean GROUP BY 1, 2 ORDER BY year DESC, total DESC, region ASC NULLS LAST"
)
_WEAPON_ZONE_BODY = (
    "SELECT weapon, zone, CAST(sum(quantity) AS BIGINT) AS total FROM clean GROUP BY 1, 2 "
    "ORDER BY total DESC, weapon ASC NULLS LAST, zone ASC NULLS LAST LIMIT 10"
)
_MONTHLY_BODY = (
    "SELECT CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month, "
    "CAST(sum(quantity) AS BIGINT) AS total FROM clean GROUP BY 1, 2 ORDER BY 1, 2"
)
_LOCALITIES_BODY = (
    "SELECT locality, region, CAST(sum(quantity) AS BIGINT) AS total FROM clean GROUP BY 1, 2 "
    "ORDER BY total DESC, locality ASC NULLS LAST, region ASC NULLS LAST LIMIT 20"
)
_SEX_MODALITY_BODY = (
    "SELECT sex, modality, CAST(sum(quantity) AS BIGINT) AS total FROM clean GROUP BY 1, 2 "
    "ORDER BY total DESC, sex ASC NULLS LAST, modality ASC NULLS LAST LIMIT 15"
)
REGION_YEAR_TOTALS_SQL = _with_clean(_REGION_YEAR_BODY)
TOP_WEAPON_ZONE_SQL = _with_clean(_WEAPON_ZONE_BODY)
MONTHLY_TREND_SQL = _with_clean(_MONTHLY_BODY)
TOP_LOCALITIES_SQL = _with_clean(_LOCALITIES_BODY)
TOP_SEX_MODALITY_SQL = _with_clean(_SEX_MODALITY_BODY)


def _records_sql(name: str, body: str, order: str, k1: str, k2: str) -> str:
    return (
        f"SELECT '{name}' AS report, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, "
        f"CAST({k1} AS VARCHAR) AS key_1, CAST({k2} AS VARCHAR) AS key_2, total FROM ({body})"
    )


_RY, _WZ, _MT, _TL = _REGION_YEAR_BODY, _WEAPON_ZONE_BODY, _MONTHLY_BODY, _LOCALITIES_BODY

# Reference SQL (DuckDB dialect) of the flat report run and of the default
# report page (positions 21..40 of the region-year report).
FLAT_REPORT_RUN_SQL = _with_clean(
    " UNION ALL ".join(
        [
            _records_sql("region_year", _RY, "year DESC, total DESC, region ASC NULLS LAST", "region", "year"),
            _records_sql("weapon_zone", _WZ, "total DESC, weapon ASC NULLS LAST, zone ASC NULLS LAST", "weapon", "zone"),
            _records_sql("monthly", _MT, "year, month", "year", "month"),
            _records_sql("localities", _TL, "total DESC, locality ASC NULLS LAST, region ASC NULLS LAST", "locality", "region"),
        ]
    )
)
REPORT_PAGE_SQL = _with_clean(
    "SELECT position, key_1, key_2, total FROM ("
    + _records_sql("region_year", _RY, "year DESC, total DESC, region ASC NULLS LAST", "region", "year")
    + ") WHERE position BETWEEN 21 AND 40 ORDER BY position"
)
_STAR_RECORDS_SQL = (
    " UNION ALL ".join(
        [
            _records_sql("region_year", _RY, "year DESC, total DESC, region ASC NULLS LAST", "region", "year"),
            _records_sql("weapon_zone", _WZ, "total DESC, weapon ASC NULLS LAST, zone ASC NULLS LAST", "weapon", "zone"),
            _records_sql("monthly", _MT, "year, month", "year", "month"),
            _records_sql("sex_modality", _SEX_MODALITY_BODY, "total DESC, sex ASC NULLS LAST, modality ASC NULLS LAST",
                         "sex", "modality"),
        ]
    )
)
STAR_REPORT_EXPORT_SQL = _with_clean(_STAR_RECORDS_SQL)
STAR_CHART_SERIES_SQL = _with_clean(f"""
SELECT report AS chart, position,
       CASE report WHEN 'monthly' THEN key_1 || '-' || lpad(key_2, 2, '0')
                   WHEN 'weapon_zone' THEN coalesce(key_1, '—')
                   ELSE coalesce(left(key_1, 1), '—') || ' — ' || coalesce(key_2, '—') END AS label,
       total
FROM ({_STAR_RECORDS_SQL}) WHERE report <> 'region_year'
""")
