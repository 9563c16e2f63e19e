"""Mix text sources to target weights.

A source whose target exceeds its size is repeated in complete epochs; the
rest is a weighted sample without replacement (Efraimidis and Spirakis):
every document draws u^(1/w), with w its quality, and the largest draws are
taken until the source's word budget is full.  A document that no longer fits
is skipped, and the draws go on with those that do.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidata.llm.tables import stored

#: Parts of the key range in which words are summed before any row is sorted.
CELLS = 4_096
#: Passes over a source's documents, each from the first one that did not fit the last.
PASSES = 4


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality(text: Column) -> Column:
    """Share of letters and white space in the text, 0.1 at least; empty texts get 0.1."""
    plain = F.length(text) - F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.greatest(F.coalesce(F.try_divide(plain, F.length(text)), F.lit(0.0)), F.lit(0.1))


def sampling_key(id: str, weight: Column, seed: int) -> Column:
    """1 - u^(1/weight), with u in (0, 1) drawn from the id: the smallest keys are taken first."""
    u = (F.shiftrightunsigned(F.xxhash64(F.col(id), F.lit(seed)), 12) + F.lit(0.5)) / F.lit(2.0**52)
    return F.lit(1.0) - F.pow(u, F.lit(1.0) / weight)


def cyclic_weights(sources: DataFrame, weights: tuple = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weigh the sources in code-point order, null last, by the repeating `weights`."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1))


def targets(sources: DataFrame, share: float = 1.0, most_epochs: int = 3) -> DataFrame:
    """Add `target`: `share` of all words, split by `weight`, at most `most_epochs` times each source.

    What a full source cannot take is shared by the others, again by weight.
    `sources` has one row per source (source, source_size, weight).  Sources
    fill up in order of their limit per weight, so the common level of the
    others follows from running sums over that order.
    """
    limit = F.col("source_size") * most_epochs
    order = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (
        sources.withColumn("_limit", limit)
        .withColumn("_left", F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_limit").over(before), F.lit(0)))
        .withColumn("_level", F.col("_left") / F.sum("weight").over(onwards))
        .withColumn("_level", F.max(F.when(F.col("_level") * F.col("weight") <= F.col("_limit"), F.col("_level"))).over(everything))
    )
    target = F.least(F.col("_limit").cast("double"), F.coalesce(F.col("_level") * F.col("weight"), F.col("_limit")))
    return levels.withColumn("target", target).drop("_limit", "_left", "_level")


def with_keys(docs: DataFrame, id: str, text: str, seed: int) -> DataFrame:
    """Add each document's `size` in words and its sampling key `_key`."""
    return docs.withColumns({"size": word_count(F.col(text)), "_key": sampling_key(id, quality(F.col(text)), seed)})


def same_source(a: DataFrame, b: DataFrame) -> Column:
    return a["source"].eqNullSafe(b["source"])


def first_left(rows: DataFrame, cells: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, below, gap): the key of the first row that exceeds its source's budget `_rest`, and the words left before it.

    `cells` has the `_words` of `rows` by source and _cell.  Only the rows of the one cell in which
    a source's budget ends are sorted, so a source may hold any share of them.
    """
    earlier = Window.partitionBy("source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    summed = cells.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    last = summed.join(budgets, same_source(summed, budgets)).drop(budgets["source"])
    last = stored(last.where("_before <= _rest AND _rest < _before + _words"), "mixture-edges")
    edge = rows.join(last, same_source(rows, last) & (rows["_cell"] == last["_cell"])).select(rows["source"], "_key", "size", "_before", "_rest")
    # Rows of one key are taken together or not at all.
    running = Window.partitionBy("source").orderBy("_key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ended = edge.withColumn("_end", F.col("_before") + F.sum("size").over(running))
    fits = F.max(F.when(F.col("_end") <= F.col("_rest"), F.col("_end")))
    return ended.groupBy("source").agg(
        F.min(F.when(F.col("_end") > F.col("_rest"), F.col("_key"))).alias("below"),
        (F.first("_rest") - F.coalesce(fits, F.first("_before"))).cast("double").alias("gap"))


def by_cell(rows: DataFrame) -> DataFrame:
    return stored(rows.groupBy("source", "_cell").agg(F.sum("size").alias("_words")), "mixture-cells")


def one_pass(low: Column, below: Column, most: Column) -> Column:
    return F.struct(low.cast("double").alias("low"), below.cast("double").alias("below"), most.cast("double").alias("most"))


def mixture_plan(rows: DataFrame, weigh=cyclic_weights, share: float = 1.0, most_epochs: int = 3) -> DataFrame:
    """One row per source: source_size, weight, target, epochs, passes, closing_id.

    Every document is taken `epochs` times, and once more if one of the passes
    takes it (its key is from `low` to under `below`, its size `most` at most)
    or it is the closing document.  `rows` holds _id, source, size and _key.
    """
    rows = rows.withColumn("_cell", F.least(F.floor(F.col("_key") * CELLS), F.lit(CELLS - 1)))
    cells = by_cell(rows)
    sources = weigh(cells.groupBy("source").agg(F.sum("_words").alias("source_size")))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    plan = targets(sources, share, most_epochs).withColumn("epochs", epochs).withColumn("_rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    plan = stored(plan, "mixture-targets")
    ends = first_left(rows, cells, plan.select("source", "_rest"))
    # Without an end the rest is zero or, by rounding, the whole source.
    whole = F.when(F.col("_rest") >= F.col("source_size"), F.lit(2.0)).otherwise(F.lit(0.0))
    plan = plan.join(ends, same_source(plan, ends), "left").drop(ends["source"]).withColumn("below", F.coalesce("below", whole))
    plan = stored(plan.withColumn("passes", F.array(one_pass(F.lit(0), F.col("below"), F.lit(float("inf"))))), "mixture-ends")
    for _ in range(PASSES - 1):
        left = plan.where("gap >= 1").select("source", "below", "gap")
        fitting = rows.join(F.broadcast(left), same_source(rows, left)).where("_key >= below AND size <= gap AND size > 0").select(rows["source"], "_key", "size", "_cell")
        cells = by_cell(fitting)
        if cells.isEmpty():
            break
        ends = first_left(fitting, cells, left.select("source", F.col("gap").alias("_rest"))).select("source", F.col("below").alias("_below"), F.col("gap").alias("_gap"))
        words = cells.groupBy("source").agg(F.sum("_words").alias("_all"))
        ends = words.join(ends, same_source(words, ends), "left").drop(ends["source"])
        # Where all that fit are taken, the pass has no end.
        below = F.coalesce("_below", F.lit(2.0))
        plan = stored(
            plan.join(ends, same_source(plan, ends), "left").drop(ends["source"]).withColumns({
                "passes": F.when(F.col("_all").isNull(), F.col("passes")).otherwise(F.array_append("passes", one_pass(F.col("below"), below, F.col("gap")))),
                "below": F.when(F.col("_all").isNull(), F.col("below")).otherwise(below),
                "gap": F.coalesce("_gap", F.col("gap") - F.coalesce("_all", F.lit(0))),
            }).drop("_below", "_gap", "_all"),
            "mixture-ends")
    # One more document, the one whose size comes nearest to it, closes the gap that is left.
    left = plan.where("gap > 0").select("source", "passes", "gap")
    later = rows.join(F.broadcast(left), same_source(rows, left)).where(~passed() & (F.col("size") < 2 * F.col("gap")))
    nearest = F.min(F.struct(F.abs(F.col("gap") - F.col("size")), "_key", "_id"))["_id"]
    closing = later.groupBy(rows["source"]).agg(nearest.alias("closing_id"))
    return stored(
        plan.join(closing, same_source(plan, closing), "left").select(
            plan["source"], "source_size", "weight", "target", "epochs", "passes", "closing_id"),
        "mixture-plan",
    )


def passed() -> Column:
    """Whether one of the plan's passes takes a document."""
    return F.exists("passes", lambda p: (F.col("_key") >= p["low"]) & (F.col("_key") < p["below"]) & (F.col("size") <= p["most"]))


def repeats(id: str) -> Column:
    """How many times the mix takes a document, from the plan's columns."""
    once_more = passed() | F.col(id).eqNullSafe(F.col("closing_id")) & F.col("closing_id").isNotNull()
    return F.col("epochs") + once_more.cast("int")


def mixed_sizes(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 1, **options) -> DataFrame:
    """One row per document: id, size, source_size, target, repeats, taken.

    `taken` is the words the mix takes from the document, repeats counted.
    Documents are taken whole; each source comes as near its target as its
    last document allows.  A null text has no words; null sources form one source.
    Equal seeds give equal mixes.  An empty table gives an empty result.
    """
    rows = stored(
        with_keys(docs.select(F.col(id).alias("_id"), F.col(text).alias("_text"), F.col(source).alias("source")), "_id", "_text", seed).drop("_text"),
        "mixture-rows",
    )
    plan = mixture_plan(rows, **options)
    return rows.join(plan, rows["source"].eqNullSafe(plan["source"])).select(
        F.col("_id").alias(id), "size", "source_size", "target", repeats("_id").alias("repeats"), (repeats("_id") * F.col("size")).alias("taken"))


def mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 1, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with all its columns.

    Texts stay where they are: only sizes and keys are summed, and one small
    row per source returns to the documents.
    """
    columns = docs.columns
    inner = {c: f"_doc_{i}" for i, c in enumerate(columns)}
    renamed = docs.select(*[F.col(f"`{c}`").alias(inner[c]) for c in columns])
    rows = with_keys(renamed.withColumn("source", F.col(inner[source])), inner[id], inner[text], seed)
    sizes = stored(rows.select(F.col(inner[id]).alias("_id"), "source", "size", "_key"), "mixture-rows")
    plan = mixture_plan(sizes, **options)
    times = repeats(inner[id])
    chosen = rows.join(plan, rows["source"].eqNullSafe(plan["source"])).where(times > 0)
    return chosen.withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).select(*[F.col(inner[c]).alias(c) for c in columns])
