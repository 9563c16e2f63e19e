"""Jobs over a folder of source tables, one function per published result.

Every job takes `(spark, data_dir)`, where `data_dir` holds the source
tables as `<name>.parquet`, and returns a lazy DataFrame.  The jobs are thin:
they read, clean and hand over to the operators, so the same operators run
unchanged on any incident-like table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidata.operators import (
    classification,
    cleaning,
    clustering,
    evaluation,
    forecast,
    patterns,
    profile,
    reports,
    risk,
    sequences,
    shifts,
    star,
    timeseries,
)
from incidata.plans import classifying, forecasting, loads, runs, warehouse
from incidata.session import reliable_checkpoint, scratch_dir
from incidata.sources.csv_export import parse_csv_lines
from incidata.sources.extract import read_extract


def table_path(data_dir: str, name: str) -> str:
    """Path of source table `name` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bulk extract as eleven text columns."""
    return read_extract(spark, table_path(data_dir, "incident_extract"))


def clean_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean incidents of the bulk extract."""
    return cleaning.clean_incidents(raw_extract(spark, data_dir))


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean incidents of the record feed, without their fetch time."""
    return cleaning.clean_incidents(spark.read.parquet(table_path(data_dir, "incident_feed")))


# --- cleaning -------------------------------------------------------------


def parse_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw event-date text with the date cleaning gives it (or null) and its row count."""
    return cleaning.parse_event_date_map(raw_extract(spark, data_dir))


def cast_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw count text with the integer cleaning gives it and its row count."""
    return cleaning.cast_quantity_map(raw_extract(spark, data_dir))


def stage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse staging rows: clean incidents with a missing characterisation labelled 'SIN DATO'."""
    return cleaning.stage_incidents(clean_extract(spark, data_dir))


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows that cleaning drops, raw values unchanged, with 'missing date' or 'invalid date'."""
    return cleaning.extract_rejects(raw_extract(spark, data_dir))


# --- flat reports ---------------------------------------------------------


def region_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per region name and year; newest year first, then largest total."""
    return reports.region_year_totals(clean_extract(spark, data_dir))


def top_weapon_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten weapon and zone combinations with the most victims."""
    return reports.top_weapon_zone(clean_extract(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per calendar month in time order; months without records are absent."""
    return reports.monthly_trend(clean_extract(spark, data_dir))


def top_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty (locality name, region name) groups with the most victims."""
    return reports.top_localities(clean_extract(spark, data_dir))


def top_sex_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen sex and circumstance combinations with the most victims."""
    return reports.top_sex_modality(clean_extract(spark, data_dir))


def report_page(
    spark: SparkSession, data_dir: str, report: str = "region_year_totals", page: int = 1, size: int = 20
) -> DataFrame:
    """One page of a named report (default: the second page of 20 region-year rows)."""
    spec = reports.REPORTS[report]
    records = reports.report_records(spec.build(clean_extract(spark, data_dir)), spec)
    return reports.report_page(records, page, size)


# --- star schema ----------------------------------------------------------


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stage_incidents(clean_extract(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension over observed dates: ordered surrogate key and calendar parts."""
    return star.dim_time(_staged(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension: distinct codes, names and zone with an ordered surrogate key."""
    return star.dim_location(_staged(spark, data_dir))


def dim_weapon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weapon dimension with an ordered surrogate key."""
    return star.dim_weapon(_staged(spark, data_dir))


def dim_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Junk dimension of (circumstance, sex, characterisation) with an ordered surrogate key."""
    return star.dim_modality(_staged(spark, data_dir))


def warehouse_load(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Build (or reuse) the star of this source folder; returns the fact rows."""
    return warehouse.warehouse_load(
        spark,
        lambda: _staged(spark, data_dir),
        warehouse.database_for(data_dir),
        warehouse.scratch_location(spark),
        force=force,
    )


def _built_star(spark: SparkSession, data_dir: str) -> star.Star:
    warehouse_load(spark, data_dir)
    return warehouse.load_star(spark, warehouse.database_for(data_dir))


def fact_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact joined on natural keys with plain equality: null keys drop rows, second spellings fan out."""
    staged = _staged(spark, data_dir)
    return star.build_fact_natural_key(staged, star.build_dimensions(staged))


def star_region_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-year victims from the star (fact joined to location and time only)."""
    return star.star_region_year_totals(_built_star(spark, data_dir))


def star_top_weapon_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten weapon and zone combinations from the star."""
    return star.star_top_weapon_zone(_built_star(spark, data_dir))


def star_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly victims from the star (fact joined to time only)."""
    return star.star_monthly_trend(_built_star(spark, data_dir))


def star_top_sex_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top fifteen sex and circumstance combinations from the star."""
    return star.star_top_sex_modality(_built_star(spark, data_dir))


def star_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled series of the monthly, weapon and circumstance charts from the star."""
    return warehouse.star_chart_series(_built_star(spark, data_dir))


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a star of the extract up to date with the record feed; returns the fact rows.

    The refreshed star has a database of its own, so that the reports of the
    extract stay those of the extract.
    """
    database = f"{warehouse.database_for(data_dir)}_refreshed"
    warehouse.warehouse_load(spark, lambda: _staged(spark, data_dir), database, warehouse.scratch_location(spark))
    return warehouse.warehouse_refresh(spark, cleaning.stage_incidents(clean_feed(spark, data_dir)), database)


def star_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star reports as records, exported as JSON arrays to a scratch folder."""
    return warehouse.star_report_export(
        spark,
        lambda: _staged(spark, data_dir),
        warehouse.database_for(data_dir),
        warehouse.scratch_location(spark),
        export_dir=scratch_dir(spark, "star-export"),
    )


# --- profiles and filtered figures -----------------------------------------


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact value of region, weapon, sex and event date in the raw extract."""
    return profile.value_distribution(raw_extract(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw extract column: rows, nulls and blank texts."""
    return profile.null_profile(spark.read.parquet(table_path(data_dir, "incident_extract")))


def location_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locality codes carried with more than one (region, locality) spelling."""
    return profile.location_code_conflicts(clean_extract(spark, data_dir))


def filtered_kpis(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Headline figures; keyword filters: first, last, region_codes, sexes, zones."""
    return profile.filtered_kpis(clean_extract(spark, data_dir), **filters)


def filtered_breakdown(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Records, victims and share per value of place, time and demographic keys under filters."""
    return profile.filtered_breakdown(clean_extract(spark, data_dir), **filters)


# --- loads -----------------------------------------------------------------


def feed_fetch_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late feed records arrive, per fetch month (from the feed table as stored)."""
    feed_rows = spark.read.parquet(table_path(data_dir, "incident_feed"))
    return profile.fetch_delay_profile(cleaning.clean_incidents(feed_rows, extra=("fetched_at",)))


def extract_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many groups of identical extract rows occur exactly k times."""
    return profile.repeated_records(raw_extract(spark, data_dir))


def weekday_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims by day of week (Sunday 0) and zone, with each day's share of its zone."""
    return profile.weekday_zone_profile(clean_extract(spark, data_dir))


def region_weapon_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per region, weapon and year with the change from the previous year."""
    return profile.region_weapon_trend(clean_extract(spark, data_dir))


def locality_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region code: victims and the shares held by its top locality and top five localities."""
    return profile.locality_concentration(clean_extract(spark, data_dir))


def region_zone_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and year: victims, rural victims and the rural share."""
    return profile.region_zone_share_trend(clean_extract(spark, data_dir))


def locality_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each locality's victims in the last twelve full months against its average year before."""
    return profile.locality_surge(clean_extract(spark, data_dir))


def locality_risk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected victims of every locality this month and in each of the past 12, with what came of those."""
    return risk.locality_risk(clean_extract(spark, data_dir))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and victims of the extract, the feed and the CSV export by month and region code."""
    return profile.source_reconciliation(
        extract=clean_extract(spark, data_dir),
        feed=clean_feed(spark, data_dir),
        csv=loads.csv_clean_and_rejects(csv_lines(spark, data_dir))[0],
    )


def category_by_circumstance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each legal characterisation within each presumed circumstance per year."""
    return profile.category_by_circumstance(stage_incidents(spark, data_dir))


def resolve_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """One official code and name for every spelling of a place; the incidents with them are written."""
    return runs.resolve_places_run(clean_extract(spark, data_dir), scratch_dir(spark, "official-places"))


def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims by year, region, characterisation and sex with all subtotals."""
    return profile.incident_cube(stage_incidents(spark, data_dir))


def extract_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the extract into a fresh table under the checkpoint root."""
    target = scratch_dir(spark, "clean-extract")
    return loads.extract_clean_load(spark, table_path(data_dir, "incident_extract"), target).table


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines of the CSV export."""
    return spark.read.parquet(table_path(data_dir, "incident_csv_lines"))


def csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-header CSV line split into fields, with its field count; nothing dropped."""
    return parse_csv_lines(csv_lines(spark, data_dir)).drop("line")


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines that yield no clean record, with 'empty line', 'wrong field count' or 'invalid date'."""
    return loads.csv_clean_and_rejects(csv_lines(spark, data_dir))[1]


def csv_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the CSV export lines into a fresh table (rejects quarantined beside it)."""
    source = table_path(data_dir, "incident_csv_lines")
    return loads.csv_clean_load(spark, source, scratch_dir(spark, "clean-csv")).table


# --- monthly series, features and forecasts --------------------------------

_FLOWS: dict = {}


def _flow_key(spark: SparkSession, data_dir: str, kind: str) -> tuple:
    """Names a workflow by the session and the state of its source files, so that changed data is fit anew.

    Only the list of files is read, not their content.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, "incident_extract"))
    state = files.agg(F.max("modificationTime"), F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return spark.sparkContext.applicationId, data_dir, kind, *state


def monthly_flow(spark: SparkSession, data_dir: str) -> forecasting.MonthlyForecast:
    """The forecast workflow of one source, built (and its model fit) once per session."""
    key = _flow_key(spark, data_dir, "monthly")
    if key not in _FLOWS:
        _FLOWS[key] = forecasting.MonthlyForecast(clean_extract(spark, data_dir))
    return _FLOWS[key]


def regional_flow(spark: SparkSession, data_dir: str) -> forecasting.RegionalForecast:
    """The pooled regional forecast workflow of one source, fit once per session."""
    key = _flow_key(spark, data_dir, "regional")
    if key not in _FLOWS:
        _FLOWS[key] = forecasting.RegionalForecast(clean_extract(spark, data_dir))
    return _FLOWS[key]


def _lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.lag_features(timeseries.monthly_series(clean_extract(spark, data_dir)))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly supervised table: five lags, seasonal terms and trend, warm-up months removed."""
    return _lag_features(spark, data_dir).orderBy("period")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature months tagged train or test (the last 24 are test)."""
    split = timeseries.temporal_split(_lag_features(spark, data_dir))
    return split.select("period", "total", "split").orderBy("period")


def recent_history(spark: SparkSession, data_dir: str, months: int = 36) -> DataFrame:
    """The 36 latest feature months as 'yyyy-MM' and integer total."""
    recent = timeseries.most_recent(_lag_features(spark, data_dir), months)
    return timeseries.history_rows(recent).orderBy("period").select("period_label", "total")


def recursive_forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month recursive forecast with the fixed linear predictor."""
    series = timeseries.monthly_series(clean_extract(spark, data_dir))
    predictor = forecast.linear_predictor(forecast.LINEAR_WEIGHTS)
    return forecast.recursive_forecast(series, predictor).orderBy("period").select("period_label", "total")


def history_with_forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """History months followed by the linear three-month forecast, tagged by kind."""
    hist = timeseries.history_rows(_lag_features(spark, data_dir)).select(
        "period", "period_label", "total", F.lit("history").alias("kind")
    )
    series = timeseries.monthly_series(clean_extract(spark, data_dir))
    fut = forecast.recursive_forecast(series, forecast.linear_predictor(forecast.LINEAR_WEIGHTS)).select(
        "period", "period_label", "total", F.lit("forecast").alias("kind")
    )
    return hist.unionByName(fut).orderBy("period").select("period_label", "total", "kind")


def region_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled monthly victims per region code (zero months included)."""
    return timeseries.gap_filled_series(clean_extract(spark, data_dir), ["region_code"])


def lag_features_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag, seasonal and trend features per region over gap-filled series."""
    series = timeseries.gap_filled_series(clean_extract(spark, data_dir), ["region_code"])
    return timeseries.lag_features(series, ["region_code"])


def baseline_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of the previous-month and same-month-last-year predictors."""
    split = timeseries.temporal_split(_lag_features(spark, data_dir))
    preds = forecasting.baseline_predictions(split)
    return evaluation.regression_metrics(preds, keys=["predictor"]).drop("n_test")


def band_thresholds_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact one-third and two-third thresholds of the monthly totals."""
    return evaluation.exact_thresholds(_lag_features(spark, data_dir), "total")


def band_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate tertile thresholds of the monthly totals (relative rank error 0.01)."""
    return evaluation.approx_thresholds(_lag_features(spark, data_dir), "total")


def banded_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low/medium/high confusion matrix of the previous-month predictor on the holdout."""
    feats = _lag_features(spark, data_dir)
    test = timeseries.temporal_split(feats).where(F.col("split") == "test")
    thresholds = evaluation.exact_thresholds(feats, "total")
    return evaluation.banded_confusion(test, thresholds, predicted="lag_1")


def gbt_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree predictions of the 24 holdout months, one step ahead from true lags."""
    return monthly_flow(spark, data_dir).holdout()


def gbt_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE, MAPE and accuracy of the boosted-tree holdout predictions."""
    return monthly_flow(spark, data_dir).metrics()


def gbt_banded_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Banded confusion matrix of the boosted-tree holdout (approximate tertiles)."""
    return monthly_flow(spark, data_dir).confusion(exact=False)


def gbt_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month recursive forecast with the boosted trees fit on the training months."""
    return monthly_flow(spark, data_dir).forecast()


def forecast_horizon_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the recursive boosted-tree forecast one, two and three months ahead over the holdout."""
    return monthly_flow(spark, data_dir).horizon_errors()


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-month forecast with ranges that at least 80% of comparable past forecasts would have kept."""
    return monthly_flow(spark, data_dir).forecast_ranges()


def consistent_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month forecasts of the nation and every region in which the regions sum to the nation."""
    return regional_flow(spark, data_dir).consistent_forecast()


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of steady monthly level, for the nation and per region."""
    return shifts.level_shifts(clean_extract(spark, data_dir))


def region_gbt_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month forecast of every region from one pooled boosted-tree model."""
    return regional_flow(spark, data_dir).forecast()


def region_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-region holdout error of the pooled regional model."""
    return regional_flow(spark, data_dir).holdout_metrics()


def monthly_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end forecast run writing its artefacts to a fresh folder."""
    return forecasting.run_monthly_forecast(clean_extract(spark, data_dir), scratch_dir(spark, "forecast-run"))


def flat_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four flat reports as positioned records after caching the clean rows once."""
    return runs.flat_report_run(clean_extract(spark, data_dir), scratch_dir(spark, "flat-reports"))


# --- pattern mining ---------------------------------------------------------


def circumstance_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one circumstance follows and precedes another in the same locality within 14 days."""
    return sequences.circumstance_sequences(clean_extract(spark, data_dir))


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.incident_baskets(clean_extract(spark, data_dir))


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct incident baskets (zone, sex, weapon, five-year period, characterisation) with counts."""
    return patterns.basket_table(_baskets(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets of 2 to 4 items with support of at least 3% over the incident baskets."""
    return patterns.frequent_itemsets(_baskets(spark, data_dir))


def rules_for_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules (1% support, 40% confidence) whose consequent is a characterisation."""
    return patterns.rules_with_consequent(patterns.association_rules(_baskets(spark, data_dir)))


def rule_mining_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write frequent itemsets and association rules; returns the rules."""
    return runs.rule_mining_run(clean_extract(spark, data_dir), scratch_dir(spark, "rule-mining"))


# --- clustering -------------------------------------------------------------


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-year victims with standardised year and total."""
    return clustering.region_year_profile(clean_extract(spark, data_dir))


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """k-means (k = 8, best of 10 restarts) cluster of every region-year profile row."""
    profile_rows = reliable_checkpoint(clustering.region_year_profile(clean_extract(spark, data_dir)))
    model, _ = clustering.best_kmeans(profile_rows, k)
    return clustering.assign(profile_rows, model).select("region", "year", "cluster")


def kmeans_select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the best k-means fit for k = 3..8, best k chosen."""
    profile_rows = reliable_checkpoint(clustering.region_year_profile(clean_extract(spark, data_dir)))
    return clustering.select_k(profile_rows)


def _fixed_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    profile_rows = clustering.region_year_profile(clean_extract(spark, data_dir))
    return clustering.row_silhouette(clustering.period_assignment(profile_rows))


def row_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of each profile row under the five-year-period assignment."""
    return _fixed_silhouettes(spark, data_dir).select("region", "year", "cluster", "silhouette")


def cluster_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of year, total and silhouette per cluster."""
    return clustering.box_stats(_fixed_silhouettes(spark, data_dir))


def cluster_mining_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose k by silhouette and assign every region-year profile; scores and box statistics are written."""
    return runs.cluster_mining_run(clean_extract(spark, data_dir), scratch_dir(spark, "cluster-mining"))


# --- classification ---------------------------------------------------------


def classifier_run(spark: SparkSession, data_dir: str) -> classifying.ClassifierRun:
    """The classifier workflow of one source, fit once per session."""
    key = _flow_key(spark, data_dir, "classifiers")
    if key not in _FLOWS:
        _FLOWS[key] = classifying.ClassifierRun(clean_extract(spark, data_dir))
    return _FLOWS[key]


def classifier_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows per split (day of month <= 21 is train) and characterisation."""
    return classification.split_counts(classification.labelled_split(clean_extract(spark, data_dir)))


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laplace-smoothed categorical naive Bayes likelihoods and class priors."""
    split = classification.labelled_split(clean_extract(spark, data_dir))
    return classification.naive_bayes_model(split.where(F.col("split") == "train"))


def category_estimate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per year, region and characterisation, with those of incidents recorded without one attributed."""
    return classification.category_estimates(clean_extract(spark, data_dir))


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes prediction, posterior and correct rows per test feature combination."""
    scores = classifier_run(spark, data_dir).nb_scores()
    return scores.select(*classification.FEATURES, "rows", "predicted", "posterior", "correct")


def naive_bayes_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of naive Bayes on the test rows."""
    run = classifier_run(spark, data_dir)
    return classification.confusion(run.nb_scores(), run.nb_classes)


def random_forest_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest prediction and correct rows per test feature combination."""
    scores = classifier_run(spark, data_dir).forest_scores()
    return scores.select(*classification.FEATURES, "rows", "predicted", "correct")


def random_forest_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the random forest on the test rows."""
    run = classifier_run(spark, data_dir)
    return classification.confusion(run.forest_scores(), run.forest_classes)


def classifier_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest AUC per class of both characterisation classifiers on the shared test rows."""
    return classifier_run(spark, data_dir).auc()


def classifier_mining_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and class: precision, recall, F1, support and accuracy; confusions written."""
    return classifying.run_classifiers(clean_extract(spark, data_dir), scratch_dir(spark, "classifiers"))
