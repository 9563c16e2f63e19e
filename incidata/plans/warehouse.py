"""Idempotent warehouse load of the incident star, and the star report export.

Tables live in one Spark database.  A load skips when all five tables exist,
unless forced; a forced or first load reads its source to the end before
any table is replaced, writes the four dimensions, and writes the fact last.
Each table names the build that wrote it, so a warehouse whose rebuild was
interrupted is never mistaken for a complete one.  The source is read twice,
once for the members of all dimensions and once for the fact: parsing dates
and counts again costs less than a copy of all clean rows with their texts.
"""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidata.functions.labels import month_label, sex_modality_label, shown
from incidata.operators import reports, star
from incidata.session import reliable_checkpoint, scratch_dir
from incidata.sources.json_arrays import write_json_arrays

DIMENSIONS = ("dim_time", "dim_location", "dim_weapon", "dim_modality")
FACT = "fact_incidents"
#: A name for staged rows; a finished load leaves no such table.
STAGING = "stg_incidents"
#: Table property that names the build a table belongs to.
BUILD = "incidata.build"


def _qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def warehouse_exists(spark: SparkSession, database: str) -> bool:
    """True only when all four dimensions and the fact exist and come from one build."""
    if not spark.catalog.databaseExists(database):
        return False
    if not all(spark.catalog.tableExists(f"{database}.{t}") for t in (*DIMENSIONS, FACT)):
        return False
    builds = {_build_of(spark, database, t) for t in (*DIMENSIONS, FACT)}
    return len(builds) == 1 and None not in builds


def _build_of(spark: SparkSession, database: str, table: str) -> str | None:
    """The build that wrote a table, or None if it was not finished."""
    properties = spark.sql(f"SHOW TBLPROPERTIES {_qualified(database, table)}").where(F.col("key") == BUILD)
    found = properties.first()
    return found["value"] if found else None


def _save(table: DataFrame, database: str, name: str, build: str) -> None:
    """Replace a table and mark it as written by `build`."""
    table.write.mode("overwrite").format("parquet").saveAsTable(_qualified(database, name))
    table.sparkSession.sql(f"ALTER TABLE {_qualified(database, name)} SET TBLPROPERTIES ('{BUILD}' = '{build}')")


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def load_star(spark: SparkSession, database: str) -> star.Star:
    """The star as stored in `database`."""
    tables = [spark.table(_qualified(database, name)) for name in (*DIMENSIONS, FACT)]
    return star.Star(*tables)


def warehouse_load(
    spark: SparkSession,
    staged_source,
    database: str,
    location: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Build the star from `staged_source()` (staged incident rows) if needed.

    Returns the fact table.  `staged_source` is a callable so that a skipped
    load never touches the source.  Its rows are read twice and must not come
    from the tables that the load replaces.
    """
    ensure_database(spark, database, location)
    if warehouse_exists(spark, database) and not force:
        return spark.table(_qualified(database, FACT))

    staged = staged_source()
    build = uuid.uuid4().hex
    dims = star.build_dimensions(staged)  # numbered and stored before anything is replaced
    for name, dim in dims.dimensions().items():
        _save(dim, database, name, build)
    dims_stored = star.Star(*(spark.table(_qualified(database, n)) for n in DIMENSIONS))
    _save(star.build_fact(staged, dims_stored), database, FACT, build)
    return spark.table(_qualified(database, FACT))


STAR_REPORTS = (
    ("region_year", star.star_region_year_totals, reports.REGION_YEAR),
    ("weapon_zone", star.star_top_weapon_zone, reports.WEAPON_ZONE),
    ("monthly", star.star_monthly_trend, reports.MONTHLY),
    ("sex_modality", star.star_top_sex_modality, reports.SEX_MODALITY),
)


def labelled_records(name: str, report: DataFrame, spec: reports.ReportSpec) -> DataFrame:
    return reports.report_records(report, spec).select(F.lit(name).alias("report"), "*")


def star_report_export(
    spark: SparkSession, staged_source, database: str, location: str | None = None, export_dir: str | None = None
) -> DataFrame:
    """Build the warehouse if absent, run the four star reports, export them.

    Returns (report, position, key_1, key_2, total); with `export_dir`, each
    report is also written there as a JSON-array file, one folder per report.
    """
    warehouse_load(spark, staged_source, database, location)
    built = load_star(spark, database)
    out = None
    for name, build, spec in STAR_REPORTS:
        records = labelled_records(name, build(built), spec)
        out = records if out is None else out.unionByName(records)
    # The reports hold a few thousand rows at most; computing them once and
    # checkpointing lets the export and the caller read the same result.
    out = reliable_checkpoint(out)
    if export_dir:
        # One write: a JSON-array file per report, in folders `_file=<report>`.
        write_json_arrays(out, export_dir, file_key="report", order_by=[out.position])
    return out


def star_chart_series(built: star.Star) -> DataFrame:
    """(chart, position, label, total): the monthly, weapon and circumstance reports, ready to plot."""
    label = {
        "monthly": month_label(F.col("key_1").cast("int"), F.col("key_2").cast("int")),
        "weapon_zone": shown(F.col("key_1")),
        "sex_modality": sex_modality_label(F.col("key_1"), F.col("key_2")),
    }
    charts = [
        labelled_records(name, build(built), spec).select(F.col("report").alias("chart"), "position", label[name].alias("label"), "total")
        for name, build, spec in STAR_REPORTS if name in label
    ]
    return charts[0].union(charts[1]).union(charts[2])


def warehouse_refresh(spark: SparkSession, arrivals: DataFrame, database: str) -> DataFrame:
    """Add newly arrived staged rows to the star in `database`; returns the fact table.

    Existing members keep their ids.  The fact then holds each distinct
    record as often as it or the arrivals held it, whichever is more, so
    repeating a refresh adds nothing.  Dimensions are written before the
    fact: a refresh that was stopped is finished by running it again.
    """
    if not warehouse_exists(spark, database):
        raise ValueError(f"no complete warehouse in database {database}; load it first")
    arrivals = reliable_checkpoint(arrivals)
    for name, new in star.unseen_members(arrivals, load_star(spark, database)).dimensions().items():
        _append(new, database, name)
    built = load_star(spark, database)
    _append(star.build_fact(arrivals, built).exceptAll(built.fact), database, FACT)
    return spark.table(_qualified(database, FACT))


def _append(rows: DataFrame, database: str, name: str) -> None:
    """Add rows, computed in full before the table changes, to a stored table."""
    reliable_checkpoint(rows).write.insertInto(_qualified(database, name))


def database_for(data_dir: str) -> str:
    """A stable database name for the star built from one source folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"incidata_star_{digest}"


def scratch_location(spark: SparkSession) -> str:
    return scratch_dir(spark, "warehouse")
