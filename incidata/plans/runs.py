"""Multi-report runs over the cleaned extract."""

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from incidata.operators import clustering, patterns, places, reports
from incidata.session import reliable_checkpoint
from incidata.sources.json_arrays import write_json_arrays

log = logging.getLogger("incidata.runs")

FLAT_COLUMNS = ("event_date", "region", "weapon", "zone", "locality", "quantity")


def flat_report_run(clean: DataFrame, export_dir: str | None = None) -> DataFrame:
    """The four flat reports after caching the clean rows once.

    Only the columns the reports read are cached; the count fills the cache
    and is the run's record count.  The reports come from one grouping-sets
    pass over the cache; their rows (a few thousand at most) are checkpointed
    so the cache can be released before returning.  With `export_dir`, each
    report is also written as JSON-array records, one folder per report
    (`_file=<report>`), all in one write.
    """
    cached = clean.select(*FLAT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        log.info("flat report run over %d clean rows", cached.count())
        records = reliable_checkpoint(reports.reports_in_one_pass(cached))
    finally:
        cached.unpersist()
    if export_dir:
        write_json_arrays(records, export_dir, file_key="report", order_by=[records.position])
    return records


def cluster_mining_run(clean: DataFrame, out_dir: str) -> DataFrame:
    """Choose k by silhouette, assign every region-year profile and describe the clusters.

    Writes `scores` (one row per k), `assignments` and `box_stats` to
    `out_dir`; returns the assignments as written.
    """
    profiles = reliable_checkpoint(clustering.region_year_profile(clean))
    scores, model = clustering.fit_each_k(profiles)
    scores.write.mode("errorifexists").parquet(f"{out_dir}/scores")
    assigned = clustering.row_silhouette(clustering.assign(profiles, model))
    assigned.select("region", "year", "total", "cluster", "silhouette").write.mode("errorifexists").parquet(f"{out_dir}/assignments")
    written = clean.sparkSession.read.parquet(f"{out_dir}/assignments")
    clustering.box_stats(written).write.mode("errorifexists").parquet(f"{out_dir}/box_stats")
    return written


def rule_mining_run(clean: DataFrame, out_dir: str) -> DataFrame:
    """Baskets -> frequent itemsets (written) -> association rules (written).

    The distinct baskets are counted once and checkpointed; both mining
    steps start from that small table.  Returns the rules as written.
    """
    weighted = reliable_checkpoint(patterns.distinct_baskets(patterns.incident_baskets(clean)))
    patterns.frequent_itemsets_of(weighted).write.mode("errorifexists").parquet(f"{out_dir}/frequent_itemsets")
    patterns.association_rules_of(weighted).write.mode("errorifexists").parquet(f"{out_dir}/rules")
    rules = clean.sparkSession.read.parquet(f"{out_dir}/rules")
    return rules.orderBy(rules.confidence.desc(), rules.support.desc(), "antecedent", "consequent")


def resolve_places_run(clean: DataFrame, out_dir: str) -> DataFrame:
    """Resolve every spelling of a place, then write the incidents with their official codes and names.

    Writes `places` and `incidents` to `out_dir`; returns the places as written.
    """
    places.resolve_places(clean).write.mode("errorifexists").parquet(f"{out_dir}/places")
    written = clean.sparkSession.read.parquet(f"{out_dir}/places")
    places.with_official_places(clean, written).write.mode("errorifexists").parquet(f"{out_dir}/incidents")
    return written
