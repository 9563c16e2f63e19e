"""Frequent itemsets and association rules over incident attribute baskets.

An incident becomes a basket of 'name=value' items (zone, sex, weapon,
five-year period, legal characterisation).  Baskets have a fixed, small
number of slots, so itemsets are counted exactly: identical baskets are
first counted once each (a map-side combined aggregate, immune to hot
values), every distinct basket then emits each of its subsets of the wanted
sizes with the basket's weight, and a second aggregate sums the weights.
The work after the first aggregate depends on the number of distinct
baskets, not on the number of incidents.  Rules follow from the itemset
counts by equi-joins on the antecedent and the consequent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASKET_ITEMS = ("zone", "sex", "weapon", "period", "category")
MIN_ITEMSET_SUPPORT = 0.03
MIN_RULE_SUPPORT = 0.01
MIN_CONFIDENCE = 0.40


def five_year_period(year: Column, origin: int = 2004, width: int = 5) -> Column:
    """First year of the `width`-year bin (bins start at `origin`) holding `year`."""
    return (F.lit(origin) + F.floor((year - F.lit(origin)) / F.lit(width)) * F.lit(width)).cast("int")


def incident_baskets(clean: DataFrame, origin: int = 2004, width: int = 5) -> DataFrame:
    """One basket per clean incident: sorted 'name=value' items, null values left out."""
    values = {
        "zone": F.col("zone"),
        "sex": F.col("sex"),
        "weapon": F.col("weapon"),
        "period": F.lpad(five_year_period(F.year("event_date"), origin, width).cast("string"), 4, "0"),
        "category": F.col("category"),
    }
    items = F.array(*[F.concat(F.lit(f"{name}="), values[name]) for name in BASKET_ITEMS])
    return clean.select(F.array_sort(F.array_compact(items)).alias("items"))


def distinct_baskets(baskets: DataFrame) -> DataFrame:
    """Each distinct item set with the number of baskets holding exactly it."""
    return baskets.groupBy("items").agg(F.count(F.lit(1)).alias("baskets"))


def _subsets(items: Column, min_size: int, max_size: int) -> Column:
    """All sub-arrays of `items` with min_size..max_size elements, order kept."""
    n = F.size(items)
    every_mask = F.when(n > 0, F.sequence(F.lit(1), F.pow(F.lit(2), n).cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )
    masks = F.filter(every_mask, lambda m: F.bit_count(m).between(min_size, max_size))
    return F.transform(masks, lambda m: F.filter(items, lambda x, i: (m / F.pow(F.lit(2), i)).cast("int") % 2 == 1))


def itemset_counts(weighted: DataFrame, min_size: int, max_size: int) -> DataFrame:
    """(itemset array, n_items, freq) for every itemset present in the baskets."""
    subsets = weighted.select(F.explode(_subsets(F.col("items"), min_size, max_size)).alias("itemset"), "baskets")
    counts = subsets.groupBy("itemset").agg(F.sum("baskets").alias("freq"))
    return counts.withColumn("n_items", F.size("itemset").cast("int"))


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float = MIN_ITEMSET_SUPPORT,
    min_items: int = 2,
    max_items: int = 4,
) -> DataFrame:
    """Itemsets of min_items..max_items items with support >= min_support.

    The most frequent come first (ties by itemset text).  Returns itemset ('|'-joined), n_items, freq, support.
    """
    return frequent_itemsets_of(distinct_baskets(baskets), min_support, min_items, max_items)


def frequent_itemsets_of(weighted, min_support=MIN_ITEMSET_SUPPORT, min_items=2, max_items=4):
    """`frequent_itemsets` over already counted distinct baskets (items, baskets)."""
    total = weighted.agg(F.sum("baskets")).scalar()
    counts = itemset_counts(weighted, min_items, max_items)
    keep = counts.where(F.col("freq") >= F.lit(min_support) * total).select(
        F.array_join("itemset", "|").alias("itemset"), "n_items", F.col("freq").cast("long").alias("freq"),
        (F.col("freq") / total).cast("double").alias("support"),
    )
    return keep.orderBy(F.col("freq").desc(), F.col("itemset").asc())


def association_rules(
    baskets: DataFrame,
    min_support: float = MIN_RULE_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    max_antecedent: int = 3,
) -> DataFrame:
    """Rules A -> c with a one-item consequent and 1..max_antecedent antecedent items.

    support = n(A and c) / N, confidence = n(A and c) / n(A), lift =
    confidence / (n(c) / N).  Only itemsets with support >= min_support can
    hold a rule, and so can only their subsets be antecedents, so counts are
    kept at that support.  Rules are ordered by confidence, then support, then
    antecedent and consequent text.
    """
    return association_rules_of(distinct_baskets(baskets), min_support, min_confidence, max_antecedent)


def association_rules_of(
    weighted, min_support=MIN_RULE_SUPPORT, min_confidence=MIN_CONFIDENCE, max_antecedent=3
):
    """`association_rules` over already counted distinct baskets (items, baskets)."""
    total = weighted.agg(F.sum("baskets")).scalar()
    counts = itemset_counts(weighted, 1, max_antecedent + 1).where(F.col("freq") >= F.lit(min_support) * total)
    counts = counts.select(F.array_join("itemset", "|").alias("key"), "itemset", "n_items", "freq")

    unions = counts.where(F.col("n_items") >= 2).select(
        "itemset", F.col("freq").alias("n_union"), F.explode("itemset").alias("consequent")
    )
    candidates = unions.select(
        F.array_join(F.array_remove("itemset", F.col("consequent")), "|").alias("antecedent"),
        "consequent",
        "n_union",
    )
    ante = counts.select(F.col("key").alias("antecedent"), F.col("freq").alias("n_ante"))
    cons = counts.where(F.col("n_items") == 1).select(F.col("key").alias("consequent"), F.col("freq").alias("n_cons"))
    rules = candidates.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("n_union") / F.col("n_ante")
    scored = rules.select(
        "antecedent",
        "consequent",
        (F.col("n_union") / total).cast("double").alias("support"),
        confidence.cast("double").alias("confidence"),
        (confidence / (F.col("n_cons") / total)).cast("double").alias("lift"),
    ).where(F.col("confidence") >= min_confidence)
    return scored.orderBy(
        F.col("confidence").desc(), F.col("support").desc(), F.col("antecedent").asc(), F.col("consequent").asc(),
    )


def rules_with_consequent(rules: DataFrame, prefix: str = "category=") -> DataFrame:
    """Rules whose consequent starts with `prefix`, by lift then antecedent."""
    return rules.where(F.col("consequent").startswith(prefix)).orderBy(F.col("lift").desc(), F.col("antecedent").asc())


def basket_table(baskets: DataFrame) -> DataFrame:
    """Distinct item sets with their basket counts, in item-set order."""
    return distinct_baskets(baskets).select("items", F.col("baskets").cast("long"))




def _with_clean(body: str) -> str:
    from incidata.operators.cleaning import CLEAN_INCIDENTS_SQL

    return f"WITH clean AS ({CLEAN_INCIDENTS_SQL}),\n{body}"


# Reference SQL (DuckDB dialect): baskets, subset counts, itemsets and rules.
_BASKETS_CTE = """
bk AS (
  SELECT list_sort(list_filter([
           'zone=' || zone, 'sex=' || sex, 'weapon=' || weapon,
           'period=' || lpad(CAST(2004 + 5 * floor((year(event_date) - 2004) / 5) AS BIGINT)::VARCHAR, 4, '0'),
           'category=' || category], lambda x: x IS NOT NULL)) AS items
  FROM clean
),
w AS (SELECT items, count(*) AS baskets FROM bk GROUP BY 1),
n AS (SELECT sum(baskets) AS total FROM w),
m AS (SELECT items, baskets, unnest(range(1, CAST(pow(2, len(items)) AS BIGINT))) AS mask FROM w),
sub AS (
  SELECT list_filter(items, lambda x, i: (mask // CAST(pow(2, i - 1) AS BIGINT)) % 2 = 1) AS s, baskets FROM m
),
cnt AS (SELECT s, len(s) AS k, sum(baskets) AS freq FROM sub GROUP BY 1)
"""

BASKETS_SQL = _with_clean(_BASKETS_CTE + "SELECT items, CAST(baskets AS BIGINT) AS baskets FROM w")

FREQUENT_ITEMSETS_SQL = _with_clean(
    _BASKETS_CTE
    + """
SELECT array_to_string(s, '|') AS itemset, CAST(k AS INTEGER) AS n_items, CAST(freq AS BIGINT) AS freq,
       freq / (SELECT total FROM n) AS support
FROM cnt WHERE k BETWEEN 2 AND 4 AND freq >= 0.03 * (SELECT total FROM n)
ORDER BY freq DESC, itemset LIMIT 10000
"""
)

_RULES_CTE = """,
fr AS (SELECT * FROM cnt WHERE k <= 4 AND freq >= 0.01 * (SELECT total FROM n)),
cand AS (SELECT s, freq AS n_union, unnest(s) AS c FROM fr WHERE k >= 2),
r AS (
  SELECT array_to_string(list_filter(cand.s, lambda x: x <> cand.c), '|') AS antecedent, cand.c AS consequent,
         cand.n_union / (SELECT total FROM n) AS support, cand.n_union / a.freq AS confidence,
         (cand.n_union / a.freq) / (cc.freq / (SELECT total FROM n)) AS lift
  FROM cand
  JOIN fr a ON a.s = list_filter(cand.s, lambda x: x <> cand.c)
  JOIN fr cc ON cc.s = [cand.c]
),
rules AS (
  SELECT * FROM r WHERE confidence >= 0.4
  ORDER BY confidence DESC, support DESC, antecedent, consequent LIMIT 10000
)
"""

RULE_MINING_RUN_SQL = _with_clean(_BASKETS_CTE + _RULES_CTE + "SELECT * FROM rules")
RULES_FOR_CATEGORY_SQL = _with_clean(
    _BASKETS_CTE + _RULES_CTE + "SELECT * FROM rules WHERE starts_with(consequent, 'category=') "
    "ORDER BY lift DESC, antecedent"
)
