"""Star schema of incidents: four dimensions and a fact at source-row grain.

Dimensions hold the distinct members of the staged rows (null is a member)
with a dense surrogate key 1..n in a stated order, nulls last.  Keys are
assigned by `number_rows`, which range-partitions instead of funnelling the
members through one task.

The fact joins each staged row to its members.  Adaptive execution broadcasts
a dimension by its measured size; a larger one meets the fact in a shuffle
join whose skewed keys (a hot locality) are split.

Two fact builds exist:
* `build_fact` (lossless): every member column matches null-safely, so the
  fact conserves rows and the sum of quantity.
* `build_fact_natural_key`: plain equality on the natural keys, location on
  codes and zone only - rows with a null key vanish and a code with two
  spellings fans out.  It reproduces the classic warehouse build and agrees
  with the lossless one on clean data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidata.operators.ordering import asc_nulls_last, number_rows
from incidata.operators.reports import sum_by
from incidata.session import reliable_checkpoint, scratch_dir

TIME_MEMBERS = ("event_date",)
LOCATION_MEMBERS = ("region_code", "region", "locality_code", "locality", "zone")
LOCATION_ORDER = ("region_code", "locality_code", "zone", "region", "locality")
WEAPON_MEMBERS = ("weapon",)
MODALITY_MEMBERS = ("modality", "sex", "category")


def _keyed(distinct: DataFrame, members, order, id_col: str) -> DataFrame:
    keyed = number_rows(distinct, asc_nulls_last(*order), id_col)
    return keyed.select(id_col, *members)


def _dimension(staged: DataFrame, members, order, id_col: str) -> DataFrame:
    return _keyed(staged.select(*members).distinct(), members, order, id_col)


def _with_calendar(keyed_dates: DataFrame) -> DataFrame:
    d = F.col("event_date")
    return keyed_dates.select(
        "time_id",
        "event_date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
    )


def dim_time(staged: DataFrame) -> DataFrame:
    """Observed dates with calendar parts; day_of_week is Sunday 0 .. Saturday 6."""
    return _with_calendar(_dimension(staged, TIME_MEMBERS, TIME_MEMBERS, "time_id"))


def dim_location(staged: DataFrame) -> DataFrame:
    """Distinct (region code, region, locality code, locality, zone) members."""
    return _dimension(staged, LOCATION_MEMBERS, LOCATION_ORDER, "location_id")


def dim_weapon(staged: DataFrame) -> DataFrame:
    return _dimension(staged, WEAPON_MEMBERS, WEAPON_MEMBERS, "weapon_id")


def dim_modality(staged: DataFrame) -> DataFrame:
    """Junk dimension of (modality, sex, category) combinations."""
    return _dimension(staged, MODALITY_MEMBERS, MODALITY_MEMBERS, "modality_id")


@dataclass
class Star:
    dim_time: DataFrame
    dim_location: DataFrame
    dim_weapon: DataFrame
    dim_modality: DataFrame
    fact: DataFrame | None = None

    def dimensions(self) -> dict:
        return {
            "dim_time": self.dim_time,
            "dim_location": self.dim_location,
            "dim_weapon": self.dim_weapon,
            "dim_modality": self.dim_modality,
        }


_DIMENSION_SPECS = (
    ("time_id", TIME_MEMBERS, TIME_MEMBERS),
    ("location_id", LOCATION_MEMBERS, LOCATION_ORDER),
    ("weapon_id", WEAPON_MEMBERS, WEAPON_MEMBERS),
    ("modality_id", MODALITY_MEMBERS, MODALITY_MEMBERS),
)


def distinct_members(staged: DataFrame) -> list[DataFrame]:
    """The distinct members of every dimension from one scan of the staged rows.

    A grouping-sets aggregate finds them in one pass and one shuffle (partial
    aggregation first, so hot members cost one row per task); `grouping_id`
    tells the dimensions apart.  The members (a small table) are checkpointed.
    """
    columns = [c for _, members, _ in _DIMENSION_SPECS for c in members]
    sets = [list(members) for _, members, _ in _DIMENSION_SPECS]
    members = staged.select(*columns).groupingSets(sets, *columns).agg(F.grouping_id().alias("_gid"))
    found = reliable_checkpoint(members)

    def members_of(members) -> DataFrame:
        gid = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in members)
        return found.where(F.col("_gid") == gid).select(*members)

    return [members_of(members) for _, members, _ in _DIMENSION_SPECS]


def build_dimensions(staged: DataFrame) -> Star:
    """All four dimensions from one scan of the staged rows."""
    found = zip(distinct_members(staged), _DIMENSION_SPECS)
    keyed = [_keyed(distinct, members, order, id_col) for distinct, (id_col, members, order) in found]
    return Star(_with_calendar(keyed[0]), keyed[1], keyed[2], keyed[3])


def unseen_members(arrivals: DataFrame, star: Star) -> Star:
    """The members of new staged rows that the star lacks, numbered on from each dimension's highest id."""
    added = []
    for distinct, dim, (id_col, members, order) in zip(distinct_members(arrivals), star.dimensions().values(), _DIMENSION_SPECS):
        known = dim.select(*[F.col(c).alias(f"_d_{c}") for c in members])
        new = distinct.join(known, [F.col(c).eqNullSafe(F.col(f"_d_{c}")) for c in members], "left_anti")
        highest = dim.agg(F.max(id_col)).first()[0] or 0
        added.append(_keyed(new, members, order, id_col).withColumn(id_col, F.col(id_col) + highest))
    return Star(_with_calendar(added[0]), added[1], added[2], added[3])


def _join_members(rows: DataFrame, dim: DataFrame, id_col: str, match, null_safe: bool) -> DataFrame:
    side = dim.select(id_col, *[F.col(c).alias(f"_d_{c}") for c in match])
    if null_safe:
        cond = [F.col(c).eqNullSafe(F.col(f"_d_{c}")) for c in match]
    else:
        cond = [F.col(c) == F.col(f"_d_{c}") for c in match]
    return rows.join(side, cond, "inner").drop(*[f"_d_{c}" for c in match])


def _fact(staged: DataFrame, star: Star, null_safe: bool, location_match) -> DataFrame:
    rows = staged
    rows = _join_members(rows, star.dim_time, "time_id", TIME_MEMBERS, null_safe)
    rows = _join_members(rows, star.dim_location, "location_id", location_match, null_safe)
    rows = _join_members(rows, star.dim_weapon, "weapon_id", WEAPON_MEMBERS, null_safe)
    rows = _join_members(rows, star.dim_modality, "modality_id", MODALITY_MEMBERS, null_safe)
    return rows.select(
        F.col("time_id").cast("long"),
        F.col("location_id").cast("long"),
        F.col("weapon_id").cast("long"),
        F.col("modality_id").cast("long"),
        F.col("quantity").cast("int"),
    )


def build_fact(staged: DataFrame, star: Star) -> DataFrame:
    """Lossless fact: one row per staged row, members matched null-safely."""
    return _fact(staged, star, True, LOCATION_MEMBERS)


def _written(star: Star) -> Star:
    """The dimensions as files, whose size tells Spark to broadcast the small ones before it moves any staged row."""
    tables = []
    for name, dim in star.dimensions().items():
        path = scratch_dir(dim.sparkSession, name.replace("_", "-"))
        dim.write.parquet(path)
        tables.append(dim.sparkSession.read.parquet(path))
    return Star(*tables)


def build_fact_natural_key(staged: DataFrame, star: Star) -> DataFrame:
    """Natural-key fact: plain equality, location matched on codes and zone only."""
    location_match = ("region_code", "locality_code", "zone")
    return _fact(staged, _written(star), False, location_match)


# --- reports on the star --------------------------------------------------


def _with_members(fact: DataFrame, dim: DataFrame, id_col: str, cols) -> DataFrame:
    side = dim.select(id_col, *cols)
    return fact.join(side, id_col, "inner")


def star_region_year_totals(star: Star) -> DataFrame:
    rows = _with_members(star.fact, star.dim_location, "location_id", ["region"])
    rows = _with_members(rows, star.dim_time, "time_id", ["year"])
    totals = sum_by(rows, ["region", "year"])
    return totals.orderBy(F.col("year").desc(), F.col("total").desc(), F.col("region").asc_nulls_last())


def star_monthly_trend(star: Star) -> DataFrame:
    rows = _with_members(star.fact, star.dim_time, "time_id", ["year", "month"])
    return sum_by(rows, ["year", "month"]).orderBy("year", "month")


def star_top_weapon_zone(star: Star, k: int = 10) -> DataFrame:
    rows = _with_members(star.fact, star.dim_weapon, "weapon_id", ["weapon"])
    rows = _with_members(rows, star.dim_location, "location_id", ["zone"])
    return sum_by(rows, ["weapon", "zone"]).orderBy(F.col("total").desc(), *asc_nulls_last("weapon", "zone")).limit(k)


def star_top_sex_modality(star: Star, k: int = 15) -> DataFrame:
    rows = _with_members(star.fact, star.dim_modality, "modality_id", ["sex", "modality"])
    return sum_by(rows, ["sex", "modality"]).orderBy(F.col("total").desc(), *asc_nulls_last("sex", "modality")).limit(k)


def _with_staged(body: str) -> str:
    from incidata.operators.cleaning import STAGED_INCIDENTS_SQL

    return f"WITH staged AS ({STAGED_INCIDENTS_SQL}),\n{body}"


_DIM_SQL = """
dim_time AS (
  SELECT CAST(row_number() OVER (ORDER BY event_date) AS BIGINT) AS time_id, event_date,
         CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
         CAST(quarter(event_date) AS INTEGER) AS quarter, CAST(dayofweek(event_date) AS INTEGER) AS day_of_week
  FROM (SELECT DISTINCT event_date FROM staged)
),
dim_location AS (
  SELECT CAST(row_number() OVER (ORDER BY region_code NULLS LAST, locality_code NULLS LAST, zone NULLS LAST,
                                          region NULLS LAST, locality NULLS LAST) AS BIGINT) AS location_id,
         region_code, region, locality_code, locality, zone
  FROM (SELECT DISTINCT region_code, region, locality_code, locality, zone FROM staged)
),
dim_weapon AS (
  SELECT CAST(row_number() OVER (ORDER BY weapon NULLS LAST) AS BIGINT) AS weapon_id, weapon
  FROM (SELECT DISTINCT weapon FROM staged)
),
dim_modality AS (
  SELECT CAST(row_number() OVER (ORDER BY modality NULLS LAST, sex NULLS LAST, category NULLS LAST) AS BIGINT)
           AS modality_id, modality, sex, category
  FROM (SELECT DISTINCT modality, sex, category FROM staged)
)
"""

# Reference SQL (DuckDB dialect) of the four dimensions and the natural-key fact.
DIM_TIME_SQL = _with_staged(_DIM_SQL + "SELECT * FROM dim_time ORDER BY time_id")
DIM_LOCATION_SQL = _with_staged(_DIM_SQL + "SELECT * FROM dim_location ORDER BY location_id")
DIM_WEAPON_SQL = _with_staged(_DIM_SQL + "SELECT * FROM dim_weapon ORDER BY weapon_id")
DIM_MODALITY_SQL = _with_staged(_DIM_SQL + "SELECT * FROM dim_modality ORDER BY modality_id")
FACT_NATURAL_KEY_SQL = _with_staged(
    _DIM_SQL
    + """
SELECT t.time_id, l.location_id, w.weapon_id, m.modality_id, s.quantity
FROM staged s
JOIN dim_time t ON s.event_date = t.event_date
JOIN dim_location l ON s.region_code = l.region_code AND s.locality_code = l.locality_code AND s.zone = l.zone
JOIN dim_weapon w ON s.weapon = w.weapon
JOIN dim_modality m ON s.modality = m.modality AND s.sex = m.sex AND s.category = m.category
"""
)
