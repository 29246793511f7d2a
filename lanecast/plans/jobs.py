"""Report and preparation jobs over a folder of shipment tables.

Every job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast import config
from lanecast.operators import (cleaning, distributions, filters, geo, profiling, quote_accuracy, reports, rolling_backtest,
                                seasonality, transit)
from lanecast.plans import encoding, features
from lanecast.operators.versions import current_shipments
from lanecast.sources import feed
from lanecast.sources.tables import read_shipment_records, read_table


def current(spark: SparkSession, data_dir: str, stage: bool = False) -> DataFrame:
    """Current shipments: the latest record per shipment_id.

    Jobs that read the current state in several branches or statistics pass ``stage=True``: it
    is then written once as a staged table and every branch reads that table.
    """
    rows = current_shipments(read_shipment_records(spark, data_dir))
    if stage:
        from lanecast.session import materialize
        return materialize(rows, "current")
    return rows


def run_filter_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_shipments(current(spark, data_dir), **filters.EXAMPLE_FILTER)


def run_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_summary(current(spark, data_dir))


def run_dimension_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dimension_domains(current(spark, data_dir))


def run_delivery_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delivery_facts(current(spark, data_dir))


def run_carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_performance(current(spark, data_dir))


def run_rank_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rank_carriers(reports.carrier_performance(current(spark, data_dir)))


def run_route_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_facts(current(spark, data_dir))


def run_top_routes_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_routes_by_volume(current(spark, data_dir))


def run_top_routes_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_routes_by_delay(current(spark, data_dir))


def run_top_routes_by_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_routes_by_transit(current(spark, data_dir))


def run_carrier_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_monthly_scorecard(current(spark, data_dir))


def run_merge_shipment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the records into a stored current-state table, one year of arrivals after the other."""
    from lanecast.session import work_path
    from lanecast.streaming.jobs import ShipmentStateSink
    records = read_shipment_records(spark, data_dir)
    arrived = F.year("recorded_at")
    years = [r[0] for r in records.select(arrived).distinct().collect()]
    table = ShipmentStateSink(spark, work_path(spark, "merged-shipments", unique=True))
    for batch, year in enumerate(sorted(years) or [0]):
        table(records.where(arrived == year), batch)
    return table.result()


# Seasonality and distributions ---------------------------------------------------------------

def run_cost_per_kg_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.cost_per_kg_mile(current(spark, data_dir))


def run_cost_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.cost_by_month(current(spark, data_dir))


def run_cost_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.cost_by_week(current(spark, data_dir))


def run_cost_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.cost_seasonality(current(spark, data_dir, stage=True))


def run_transit_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.transit_per_mile(current(spark, data_dir))


def run_transit_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.transit_seasonality(current(spark, data_dir))


def run_robust_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.robust_range(current(spark, data_dir))


def run_season_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.season_position(current(spark, data_dir))


def run_approx_unit_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.unit_cost_quantiles(current(spark, data_dir))


def run_winsorize_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.winsorize_metric(current(spark, data_dir))


def run_metric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.metric_histogram(distributions.winsorize_metric(current(spark, data_dir)))


# Cleaning ------------------------------------------------------------------------------------

def run_impute_carrier_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cleaning.impute_carrier_medians(cleaning.with_cost(current(spark, data_dir)))
    return rows.select("shipment_id", "carrier", "distance_miles", "weight_kg")


def run_impute_carrier_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cleaning.impute_carrier_modes(cleaning.with_cost(current(spark, data_dir)))
    return rows.select("shipment_id", "carrier", "origin_warehouse", "destination")


def run_trim_cost_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cleaning.trim_cost_iqr(cleaning.with_cost(current(spark, data_dir)))
    return rows.select("shipment_id", "cost", "lower_bound", "upper_bound")


def run_cap_dhl_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cleaning.cap_dhl_cost(cleaning.with_cost(current(spark, data_dir)))
    return rows.select("shipment_id", "carrier", "cost", "capped")


def run_clean_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_training_rows(current(spark, data_dir))


def run_carrier_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.carrier_data_quality(current(spark, data_dir))


# Geography -----------------------------------------------------------------------------------

def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.build_gazetteer(read_table(spark, data_dir, "gazetteer"))


def run_build_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities(spark, data_dir)


def run_geocode_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geocode_origins(current(spark, data_dir), read_table(spark, data_dir, "warehouses"),
                               cities(spark, data_dir))


def run_origin_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.origin_volume(current(spark, data_dir), read_table(spark, data_dir, "warehouses"),
                             cities(spark, data_dir))


def run_destination_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.destination_volume(current(spark, data_dir), cities(spark, data_dir))


def run_network_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    ships, gaz = current(spark, data_dir, stage=True), cities(spark, data_dir)
    origins = geo.origin_volume(ships, read_table(spark, data_dir, "warehouses"), gaz)
    return geo.network_centroid(origins, geo.destination_volume(ships, gaz))


def run_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.top_destinations(geo.destination_volume(current(spark, data_dir), cities(spark, data_dir)))


def run_lane_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.lane_distances(read_table(spark, data_dir, "quote_requests"),
                              read_table(spark, data_dir, "warehouses"), cities(spark, data_dir))


def run_unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.unresolved_locations(read_table(spark, data_dir, "quote_requests"),
                                    read_table(spark, data_dir, "warehouses"), cities(spark, data_dir))


def run_location_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.location_match_rates(current(spark, data_dir), read_table(spark, data_dir, "warehouses"),
                                    cities(spark, data_dir))


# Feeds and arrival profile -------------------------------------------------------------------

def run_ingest_shipment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed shipment table, as written; ``parse_failures`` beside it counts the failed values per column."""
    from lanecast.session import work_path
    lines, out = read_table(spark, data_dir, "shipment_feed"), work_path(spark, "feeds", unique=True)
    feed.write_typed_feed(feed.ingest_shipment_feed(lines), out + "/shipments")
    feed.failures_by_column(lines).write.parquet(out + "/parse_failures")
    return spark.read.parquet(out + "/shipments")


def run_feed_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_failures(read_table(spark, data_dir, "shipment_feed"))


def run_late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_arrival_profile(read_shipment_records(spark, data_dir))


# Features and encodings ----------------------------------------------------------------------

TRAINING_CUTOFF = "2024-07-01"


def clean_rows(spark: SparkSession, data_dir: str, current_rows: DataFrame | None = None) -> DataFrame:
    """Cleaned training rows; jobs that already staged the current shipments pass them in."""
    return cleaning.clean_training_rows(current_rows if current_rows is not None else current(spark, data_dir))


def time_split(rows: DataFrame, cutoff: str = TRAINING_CUTOFF) -> DataFrame:
    """Training rows are those shipped before ``cutoff`` or undated; the rest validate."""
    d = F.col("shipment_date")
    return rows.withColumn("split", F.when(d.isNull() | (d < F.lit(cutoff).cast("date")), F.lit("train"))
                           .otherwise(F.lit("validation")))


def run_calendar_carrier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.calendar_carrier_features(clean_rows(spark, data_dir))


def run_dhl_tier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.dhl_tier_features(clean_rows(spark, data_dir))


def run_route_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.route_features(clean_rows(spark, data_dir), read_table(spark, data_dir, "route_rules"))


def run_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.stratified_split(clean_rows(spark, data_dir), seed=42).select("shipment_id", "carrier", "split")


def run_assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    split = encoding.stratified_split(clean_rows(spark, data_dir), seed=42)
    return encoding.assign_folds(split.where(F.col("split") == "train"), seed=42).select("shipment_id", "fold")


def _routed_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = features.with_route(clean_rows(spark, data_dir), read_table(spark, data_dir, "route_rules"))
    return time_split(rows)


def run_carrier_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _routed_time_split(spark, data_dir)
    counts = encoding.carrier_route_count_table(rows.where(F.col("split") == "train"))
    return encoding.attach_carrier_route_counts(rows, counts).select(
        "shipment_id", "carrier", "route", "carrier_route_count")


def run_transit_target_means(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _routed_time_split(spark, data_dir)
    means, global_mean = encoding.target_mean_tables(rows.where(F.col("split") == "train"))
    return encoding.attach_target_means(rows, means, global_mean).select(
        "shipment_id", "days_mean_carrier", "days_mean_route", "days_mean_carrier_route", "global_mean")


def run_standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = time_split(features.model_features(clean_rows(spark, data_dir), read_table(spark, data_dir, "route_rules")))
    train = rows.where(F.col("split") == "train")
    counted = encoding.attach_carrier_route_counts(train, encoding.carrier_route_count_table(train))
    return encoding.standardization_table(counted)


def run_one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = time_split(clean_rows(spark, data_dir))
    return encoding.one_hot_vocabulary(rows.where(F.col("split") == "train"))


def run_hash_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.hash_routes(features.route_features(clean_rows(spark, data_dir),
                                                        read_table(spark, data_dir, "route_rules")))


# Quote preparation ---------------------------------------------------------------------------

def quote_pairs(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Quotable requests paired with every history carrier, with their distances."""
    requests = read_table(spark, data_dir, "quote_requests")
    wh, gaz = read_table(spark, data_dir, "warehouses"), cities(spark, data_dir)
    quotable = transit.quotable_requests(requests, wh, gaz)
    history = history if history is not None else current(spark, data_dir)
    pairs = transit.expand_carriers(quotable, history)
    return transit.with_request_distance(pairs, requests, wh, gaz)


def run_expand_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "quote_requests")
    quotable = transit.quotable_requests(requests, read_table(spark, data_dir, "warehouses"), cities(spark, data_dir))
    return transit.expand_carriers(quotable, current(spark, data_dir)).select(
        "request_id", "carrier", "origin_warehouse", "destination", "weight_kg", "shipment_date")


def run_transit_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    history = current(spark, data_dir, stage=True)
    return transit.transit_backoff(quote_pairs(spark, data_dir, history), history)


def transit_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    history = current(spark, data_dir, stage=True)
    pairs = quote_pairs(spark, data_dir, history)
    backoff = transit.transit_backoff(pairs.withColumnRenamed("distance_miles", "miles"), history,
                                      keep=("miles", "shipment_date"))
    return transit.transit_range(backoff, miles="miles")


def run_transit_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit_ranges(spark, data_dir).select("request_id", "carrier", "transit_low", "transit_high")


def run_delivery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.delivery_windows(transit_ranges(spark, data_dir)).select(
        "request_id", "carrier", "delivery_start", "delivery_end", "window_label")


def run_approx_lane_transit_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.lane_transit_quartiles(current(spark, data_dir))


def run_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = read_table(spark, data_dir, "route_rules")
    history = current(spark, data_dir, stage=True)
    train = time_split(features.with_route(clean_rows(spark, data_dir, history), rules)).where(F.col("split") == "train")
    counts = encoding.carrier_route_count_table(train)
    means, global_mean = encoding.target_mean_tables(train)
    pairs = quote_pairs(spark, data_dir, history).withColumns({
        "origin_warehouse": F.coalesce(F.col("origin_warehouse"), F.lit("Unknown")),
        "destination": F.coalesce(F.col("destination"), F.lit("Unknown"))})
    rows = features.model_features(pairs.withColumnRenamed("request_id", "shipment_id"), rules)
    rows = encoding.attach_carrier_route_counts(rows, counts)
    rows = encoding.attach_target_means(rows, means, global_mean)
    return rows.select(F.col("shipment_id").alias("request_id"), "carrier", "distance_miles", "month", "day_of_week",
                       "is_holiday_season", "is_dhl", "route", "is_problem_route", "dhl_distance_tier",
                       "carrier_route_count", "days_mean_carrier_route")


# Models ----------------------------------------------------------------------------------------

def _prepared(spark: SparkSession, data_dir: str, seed: int = 42):
    from lanecast.plans import training
    rows = training.prepare_rows(current(spark, data_dir), read_table(spark, data_dir, "route_rules"), seed=seed)
    return training.encode(rows)


def run_assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    return prep.cost_data.select("shipment_id", "split", "features")


def run_train_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.ml.regression import GBTRegressionModel

    from lanecast.plans import models, registry, training
    prep = _prepared(spark, data_dir)
    model = models.fit_cost_gbt(prep.cost_data, training.TrainingOptions().cost_settings)
    path = registry.new_run_dir(spark, data_dir) + "/cost_model"
    model.write().overwrite().save(path)
    reloaded = GBTRegressionModel.load(path)
    val = prep.cost_data.where("is_validation")
    return models.predict_cost(reloaded, val, "predicted").select(
        "shipment_id", "carrier", F.col("cost").alias("actual"), "predicted")


def run_train_transit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from lanecast.plans import models, registry, training
    prep = _prepared(spark, data_dir)
    model = models.fit_poisson_boost(prep.days_data, training.TrainingOptions().days_settings)
    path = registry.new_run_dir(spark, data_dir) + "/days_model"
    model.save(path, spark)
    reloaded = models.PoissonBoostModel.load(spark, path)
    val = prep.days_data.where("is_validation")
    return reloaded.transform(val, "predicted").select(
        "shipment_id", "carrier", F.col("transit_days").alias("actual"), "predicted")


def tuned_trials(prep) -> DataFrame:
    """Searches the settings of both targets on these rows."""
    from lanecast.plans import training
    o = training.TrainingOptions()
    cost = training.tune(prep.cost_data, "cost", o.seed, o.tune_trials, o.trial_rounds, o.parallelism)
    days = training.tune(prep.days_data, "days", o.seed, o.tune_trials, o.trial_rounds, o.parallelism)
    return cost.unionByName(days)


def run_tune_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuned_trials(_prepared(spark, data_dir))


def run_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    from lanecast.plans import models, training
    o = training.TrainingOptions()
    prep = _prepared(spark, data_dir)
    trials = tuned_trials(prep)
    rounds = models.TreeSettings(max_rounds=o.trial_rounds)  # no fold is left to tell when to stop
    cost_s = training.best_settings(trials.where(F.col("target") == "cost"), rounds)
    days_s = training.best_settings(trials.where(F.col("target") == "days"), rounds)
    cost = training.cross_validate(prep.rows, "cost", cost_s, o.seed, parallelism=o.parallelism)
    days = training.cross_validate(prep.rows, "days", days_s, o.seed, parallelism=o.parallelism)
    return cost.unionByName(days)


def _time_split_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from lanecast.plans import models
    from lanecast.session import materialize
    rows = features.model_features(clean_rows(spark, data_dir), read_table(spark, data_dir, "route_rules"))
    rows = time_split(rows).withColumns({"label": models.cost_label(),
                                         "is_validation": F.col("split") == "validation"})
    return materialize(rows)


def run_train_dhl_segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    from lanecast.plans import models, training
    from lanecast.session import materialize
    rows = _time_split_model_rows(spark, data_dir)
    enc = models.FeatureEncoder.fit(rows.where(~F.col("is_validation")), "cost")
    dhl = rows.where(F.col("label").isNotNull() & (F.col("carrier") == config.DHL))  # no segment has other carriers
    data = materialize(enc.transform(dhl))
    _, counts = training.fit_segment_models(data, training.TrainingOptions().segment_settings)
    return counts


def run_segment_model_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    from lanecast.plans import models
    rows = _time_split_model_rows(spark, data_dir)
    counts = models.segment_training_counts(rows.where(~F.col("is_validation")))
    trained = {r["segment"]: r["trained"] for r in counts.collect()}
    return models.route_to_model(rows, trained).select("shipment_id", "carrier", "model")


def run_train_pooled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from lanecast.plans import models, training
    prep = _prepared(spark, data_dir)
    model = training.fit_pooled_model(prep.cost_data, training.TrainingOptions().pooled_settings)
    val = prep.cost_data.where(F.col("is_validation") & models.pooled_condition())
    return models.predict_cost(model, val, "predicted").select(
        "shipment_id", "carrier", F.col("cost").alias("actual"), "predicted")


def _train_and_save(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """The errors per carrier of a new training run, and the folder with its models."""
    from lanecast.plans import registry, training
    run_dir = registry.new_run_dir(spark, data_dir)
    return training.train_cost_transit_models(
        current(spark, data_dir), read_table(spark, data_dir, "route_rules"), run_dir), run_dir


def run_train_cost_transit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_and_save(spark, data_dir)[0]


def trained_bundle(spark: SparkSession, data_dir: str):
    """The saved models of the tables as they are now; they are trained first if there are none.

    Tables can change or grow in place, so models are found by the state of the table files.
    """
    from lanecast.plans import registry, training
    return training.load_bundle(spark, registry.saved_run(spark, data_dir) or _train_and_save(spark, data_dir)[1])


# Scoring and quoting ------------------------------------------------------------------------------

def run_score_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    from lanecast.plans import scoring
    from lanecast.session import work_path
    bundle = trained_bundle(spark, data_dir)
    scored = scoring.score_shipments(clean_rows(spark, data_dir), read_table(spark, data_dir, "route_rules"), bundle)
    out = work_path(spark, "scored_shipments", unique=True)
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_quote_all_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    from lanecast.plans import quoting
    from lanecast.session import work_path
    bundle = trained_bundle(spark, data_dir)
    requests = read_table(spark, data_dir, "quote_requests")
    wh, gaz = read_table(spark, data_dir, "warehouses"), cities(spark, data_dir)
    quotes = quoting.quote_all_carriers(requests, current(spark, data_dir, stage=True), wh, gaz,
                                        read_table(spark, data_dir, "route_rules"),
                                        read_table(spark, data_dir, "carrier_factors"), bundle)
    out = work_path(spark, "quotes", unique=True)
    quoting.write_quotes(quotes, quoting.unquotable_requests(requests, wh, gaz), out)
    return spark.read.parquet(out + "/quotes")


def run_cheapest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    from lanecast.plans import quoting
    return quoting.cheapest_quote(run_quote_all_carriers(spark, data_dir))


# Streaming jobs run to completion over the shipment records ------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    from lanecast.session import work_path
    root = work_path(spark, "streams", name, unique=True)
    return root + "/table", root + "/checkpoint"


def run_stream_ingest_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    from lanecast.streaming import jobs as streams
    table, ckpt = _stream_dirs(spark, "ingest")
    streams.stream_ingest_shipments(spark, data_dir, table, ckpt).awaitTermination()
    return streams.ShipmentStateSink(spark, table).result()


def run_stream_carrier_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    from lanecast.streaming import jobs as streams
    table, ckpt = _stream_dirs(spark, "daily")
    streams.stream_carrier_daily_performance(spark, data_dir, table, ckpt).awaitTermination()
    return streams.DailyPerformanceSink(spark, table).result()


def run_stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    from lanecast.streaming import jobs as streams
    table, ckpt = _stream_dirs(spark, "intake")
    streams.stream_hourly_intake(spark, data_dir, table, ckpt).awaitTermination()
    return streams.IntakeSink(spark, table).result()


# Smoothing, dashboard and relational loading ---------------------------------------------------------

def run_loess_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    from lanecast.operators import loess
    return loess.loess_trend(current(spark, data_dir))


def run_shipment_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    from lanecast.plans import dashboard
    return dashboard.shipment_dashboard(current(spark, data_dir), read_table(spark, data_dir, "warehouses"),
                                        cities(spark, data_dir), **filters.EXAMPLE_FILTER)


# Session setting naming the relational source of shipment records (a JDBC URL).
JDBC_URL_SETTING = "spark.lanecast.jdbc.url"


def run_load_shipments_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    from lanecast.sources import jdbc
    from lanecast.sources.tables import table_path
    url = spark.conf.get(JDBC_URL_SETTING, None)
    rows, _ = jdbc.load_shipments_with_fallback(spark, table_path(data_dir, "shipments"), url=url)
    return rows


# DuckDB check SQL of the model-routing and request-feature queries -----------------------------

def _sql_over_clean(body: str, more_ctes: str = "") -> str:
    from lanecast.operators.cleaning import CLEAN_ROWS_CTES
    from lanecast.operators.versions import over_current
    return over_current(body, extra_ctes=CLEAN_ROWS_CTES + ("," + more_ctes if more_ctes else ""))


_SEGMENT_COUNTS_CTES = """
tr AS (SELECT * FROM clean WHERE shipment_date IS NULL OR shipment_date < DATE '2024-07-01'),
segs AS (
  SELECT 'dhl_long' AS segment, count_if(carrier = 'DHL' AND coalesce(distance_miles > 2000, false)) AS training_rows,
         11 AS need FROM tr
  UNION ALL SELECT 'dhl_heavy', count_if(carrier = 'DHL' AND coalesce(weight_kg > 30, false)), 6 FROM tr
  UNION ALL SELECT 'dhl_normal', count_if(carrier = 'DHL' AND NOT coalesce(distance_miles > 2000, false)
                                          AND NOT coalesce(weight_kg > 30, false)), 30 FROM tr)
"""

TRAIN_DHL_SEGMENT_MODELS_SQL = _sql_over_clean(
    "SELECT segment, training_rows, training_rows >= need AS trained FROM segs", _SEGMENT_COUNTS_CTES)

SEGMENT_MODEL_ROUTING_SQL = _sql_over_clean("""
SELECT c.shipment_id, c.carrier,
       CASE WHEN c.carrier = 'DHL' THEN
              CASE WHEN coalesce(c.weight_kg > 30, false) AND h.trained THEN 'dhl_heavy'
                   WHEN coalesce(c.distance_miles > 2000, false) AND l.trained THEN 'dhl_long'
                   WHEN n.trained THEN 'dhl_normal' ELSE 'global' END
            WHEN c.carrier IN ('UPS', 'FedEx', 'Amazon Logistics', 'LaserShip', 'OnTrac', 'USPS') THEN 'pooled'
            ELSE 'global' END AS model
FROM clean c,
     (SELECT training_rows >= need AS trained FROM segs WHERE segment = 'dhl_heavy') h,
     (SELECT training_rows >= need AS trained FROM segs WHERE segment = 'dhl_long') l,
     (SELECT training_rows >= need AS trained FROM segs WHERE segment = 'dhl_normal') n
""", _SEGMENT_COUNTS_CTES)


def _request_features_sql() -> str:
    from lanecast.operators.geo import REQUEST_CTES
    from lanecast.operators.transit import QUOTE_PAIR_CTES
    from lanecast.plans.features import FEATURE_SELECT_SQL
    body = f"""
SELECT p.request_id, p.carrier, p.distance_miles, p.month, p.day_of_week, p.is_holiday_season, p.is_dhl, p.route,
       p.is_problem_route, p.dhl_distance_tier, coalesce(rc.n, 0) AS carrier_route_count,
       coalesce(rc.m, (SELECT avg(transit_days) FROM trn WHERE transit_days IS NOT NULL)) AS days_mean_carrier_route
FROM (SELECT request_id, carrier, distance_miles, {FEATURE_SELECT_SQL}
      FROM (SELECT * REPLACE (coalesce(origin_warehouse, 'Unknown') AS origin_warehouse,
                              coalesce(destination, 'Unknown') AS destination) FROM pairs)) p
LEFT JOIN (SELECT carrier, origin_warehouse || '→' || destination AS route, count(*) AS n, avg(transit_days) AS m
           FROM trn GROUP BY 1, 2) rc
  ON rc.carrier = p.carrier AND rc.route = p.route
"""
    trn = "trn AS (SELECT * FROM clean WHERE shipment_date IS NULL OR shipment_date < DATE '2024-07-01')"
    return _sql_over_clean(body, ",".join([trn, REQUEST_CTES, QUOTE_PAIR_CTES]))


REQUEST_FEATURES_SQL = _request_features_sql()


def run_quote_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_accuracy.quote_accuracy(read_table(spark, data_dir, "accepted_quotes"), read_shipment_records(spark, data_dir))


def run_quote_window_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_backtest.rolling_window_coverage(read_shipment_records(spark, data_dir))


def run_transit_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.transit_window_coverage(current(spark, data_dir, stage=True))


def run_lane_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.lane_cost_index(current(spark, data_dir))


def run_quote_window_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transit-window coverage of the shipments dated from the training cut-off on, quoted from
    the history recorded before it."""
    return transit.quote_window_backtest(read_shipment_records(spark, data_dir), TRAINING_CUTOFF)


TRANSIT_WINDOW_COVERAGE_SQL = transit.transit_window_coverage_sql()
QUOTE_WINDOW_BACKTEST_SQL = transit.quote_window_backtest_sql(TRAINING_CUTOFF)
