"""One official place for every spelling.

Codes and names of places come with second spellings and without codes.  The
work starts from the distinct spellings with their incidents, so it grows with
the spellings and not with the records.
"""

from unicodedata import normalize

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidata.operators.cleaning import CLEAN_INCIDENTS_SQL

PLACE = ("region_code", "region", "locality_code", "locality")
OFFICIAL = tuple(f"official_{name}" for name in ("region_code", "region", "locality_code", "locality"))


def _accented() -> tuple[str, str]:
    """Capital letters that carry a mark, and their plain letters."""
    pairs = [(chr(c), normalize("NFD", chr(c))[0]) for c in range(0xC0, 0x250) if len(normalize("NFD", chr(c))) > 1 and chr(c).isupper()]
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


_MARKED, _PLAIN = _accented()


def name_key(name: Column) -> Column:
    """The name in capitals without accents and white space: equal for names that differ in nothing else."""
    return F.regexp_replace(F.translate(F.upper(name), _MARKED, _PLAIN), r"[\s\p{Z}\p{M}]+", "")


def _with_one_left_out(key: Column) -> Column:
    """The key and every key with one character less; keys one change apart share one of them."""
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length(key), F.lit(1))), lambda i: F.concat(F.substr(key, F.lit(1), i - 1), F.substr(key, i + 1)))
    return F.array_distinct(F.concat(F.array(key), shorter))


def _fitting_code(lacking: DataFrame, coded: DataFrame) -> DataFrame:
    """(own_region, key, code, close): the only locality code that fits a name without one, as far as there is just one.

    Codes with the same name key come first; only where there is none do names
    count that differ by one inserted, removed or replaced character.
    """
    near = lacking.withColumn("part", F.explode(_with_one_left_out(F.col("key")))).join(
        coded.withColumn("part", F.explode(_with_one_left_out(F.col("coded_key")))), "part")
    near = near.where((F.levenshtein("key", "coded_key") <= 1) & (F.col("own_region").isNull() | (F.col("own_region") == F.col("region_code"))))
    same = F.col("key") == F.col("coded_key")
    found = near.groupBy("own_region", "key").agg(
        F.collect_set(F.when(same, F.col("locality_code"))).alias("same"), F.collect_set("locality_code").alias("close"))
    fitting = F.when(F.size("same") > 0, F.col("same")).otherwise(F.col("close"))
    return found.select("own_region", "key", F.when(F.size(fitting) == 1, fitting[0]).alias("code")).where("code IS NOT NULL")


def most_carried(spellings: DataFrame, code: str, name: str) -> DataFrame:
    """(code, name): the name that most incidents with a code carry; of equally common ones the smallest text."""
    votes = spellings.where(F.col(code).isNotNull() & F.col(name).isNotNull()).groupBy(code, name).agg(F.sum("records").alias("n"))
    return votes.groupBy(code).agg(F.min(F.struct(-F.col("n"), F.col(name).alias("name")))["name"].alias("name"))


def resolve_places(clean: DataFrame) -> DataFrame:
    """One row per distinct spelling of a place with its official codes, names and number of incidents.

    A missing locality code is found by the locality's name, within the row's
    region where that is known; it stays null where no code or several fit.
    """
    spellings = clean.groupBy(*PLACE).agg(F.count("*").alias("records"))
    keyed = spellings.withColumn("key", name_key(F.col("locality")))
    lacking = keyed.where("locality_code IS NULL AND key IS NOT NULL").select(F.col("region_code").alias("own_region"), "key").distinct()
    coded = keyed.where("locality_code IS NOT NULL AND key IS NOT NULL").select("region_code", "locality_code", F.col("key").alias("coded_key")).distinct()
    fitting = _fitting_code(lacking, coded).withColumnRenamed("key", "found_key")
    match = F.col("locality_code").isNull() & F.col("region_code").eqNullSafe(F.col("own_region")) & (F.col("key") == F.col("found_key"))
    rows = keyed.join(fitting, match, "left").withColumn("official_locality_code", F.coalesce("locality_code", "code"))
    regions = most_carried(spellings, "locality_code", "region_code").toDF("official_locality_code", "carried_region")
    rows = rows.join(regions, "official_locality_code", "left").withColumn("official_region_code", F.coalesce("carried_region", "region_code"))
    rows = rows.join(most_carried(spellings, "region_code", "region").toDF("official_region_code", "official_region"), "official_region_code", "left")
    rows = rows.join(most_carried(spellings, "locality_code", "locality").toDF("official_locality_code", "official_locality"), "official_locality_code", "left")
    return rows.select(*PLACE, *OFFICIAL, "records")


def with_official_places(clean: DataFrame, places: DataFrame) -> DataFrame:
    """The incidents with their official codes and names added."""
    spelling = places.select(*[F.col(c).alias(f"_{c}") for c in PLACE], *OFFICIAL)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE]
    return clean.join(spelling, same, "left").drop(*[f"_{c}" for c in PLACE])


# Reference SQL (DuckDB dialect).
RESOLVE_PLACES_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
s AS (SELECT region_code, region, locality_code, locality, count(*) AS records,
             regexp_replace(strip_accents(upper(locality)), '\\s+', '', 'g') AS key FROM clean GROUP BY ALL),
fits AS (
  SELECT a.region_code AS rc, a.key AS k, b.locality_code AS code, min(levenshtein(a.key, b.key)) AS d
  FROM (SELECT DISTINCT region_code, key FROM s WHERE locality_code IS NULL AND key IS NOT NULL) a
  JOIN (SELECT DISTINCT region_code, locality_code, key FROM s WHERE locality_code IS NOT NULL AND key IS NOT NULL) b
    ON levenshtein(a.key, b.key) <= 1 AND (a.region_code IS NULL OR a.region_code = b.region_code)
  GROUP BY ALL),
best AS (
  SELECT rc, k, min(code) AS code FROM fits f
  WHERE d = (SELECT min(d) FROM fits g WHERE g.rc IS NOT DISTINCT FROM f.rc AND g.k = f.k) GROUP BY rc, k HAVING count(*) = 1),
coded AS (
  SELECT s.*, coalesce(s.locality_code, best.code) AS olc
  FROM s LEFT JOIN best ON s.locality_code IS NULL AND s.region_code IS NOT DISTINCT FROM best.rc AND s.key = best.k),
vote AS (
  SELECT 'rc' AS kind, locality_code AS code, region_code AS name, sum(records) AS n FROM s GROUP BY ALL
  UNION ALL SELECT 'l', locality_code, locality, sum(records) FROM s GROUP BY ALL
  UNION ALL SELECT 'r', region_code, region, sum(records) FROM s GROUP BY ALL),
won AS (SELECT kind, code, name FROM vote WHERE code IS NOT NULL AND name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY kind, code ORDER BY n DESC, name) = 1),
placed AS (SELECT coded.*, coalesce(won.name, region_code) AS orc FROM coded LEFT JOIN won ON won.kind = 'rc' AND won.code = olc)
SELECT region_code, region, locality_code, locality, orc AS official_region_code, r.name AS official_region,
       olc AS official_locality_code, l.name AS official_locality, records
FROM placed LEFT JOIN won r ON r.kind = 'r' AND r.code = orc LEFT JOIN won l ON l.kind = 'l' AND l.code = olc
"""
