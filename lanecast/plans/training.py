"""End-to-end training of cost and transit-day models on cleaned shipments.

Steps: clean current shipments; split 80/20 within each carrier by a seeded hash; derive
features; fit encoders on training rows; tune and fit the global cost model (log cost) and
the Poisson transit model; fit DHL segment models and one pooled model for six carriers;
score validation rows once; fit calibration factors and blend weights on them; evaluate per
carrier and overall; save every model, table and the run metadata.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import math
import random
import time
from contextlib import contextmanager
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast import config
from lanecast.operators import calibration as cal
from lanecast.operators.cleaning import clean_training_rows
from lanecast.plans import encoding, features
from lanecast.plans.models import (
    SEGMENT_RULES, FeatureEncoder, PoissonBoostModel, TreeSettings, cost_label, fit_cost_gbt, fit_poisson_boost,
    pooled_condition, predict_cost, route_to_model, segment_condition, segment_training_counts)
from lanecast.session import materialize
from lanecast.sources import artifacts

log = logging.getLogger("lanecast.training")


@contextmanager
def _stage(name: str):
    start = time.monotonic()
    yield
    log.info("%s took %.1f s", name, time.monotonic() - start)


# Search space of the seeded random search.
SEARCH_SPACE = {
    "learning_rate": (0.01, 0.2),      # log-uniform
    "max_depth": (5, 20),
    "min_rows_per_leaf": (5, 50),
    "feature_fraction": (0.6, 1.0),
    "row_fraction": (0.6, 1.0),
}


@dataclass
class TrainingOptions:
    seed: int = 42
    validation_fraction: float = 0.2
    tune_trials: int = 30
    trial_rounds: int = 10
    parallelism: int = 8
    cost_settings: TreeSettings = field(default_factory=TreeSettings)
    days_settings: TreeSettings = field(default_factory=lambda: TreeSettings(patience=10))
    segment_settings: TreeSettings = field(default_factory=lambda: TreeSettings(max_depth=4, min_rows_per_leaf=5,
                                                                                patience=30))
    pooled_settings: TreeSettings = field(default_factory=lambda: TreeSettings(min_rows_per_leaf=10, patience=30))


def sample_settings(seed: int, trials: int, rounds: int) -> list[TreeSettings]:
    """Seeded random draws from the search space; the same seed gives the same trials."""
    rng = random.Random(seed)
    out = []
    lo, hi = SEARCH_SPACE["learning_rate"]
    for i in range(trials):
        out.append(TreeSettings(
            learning_rate=math.exp(rng.uniform(math.log(lo), math.log(hi))),
            max_depth=rng.randint(*SEARCH_SPACE["max_depth"]),
            min_rows_per_leaf=rng.randint(*SEARCH_SPACE["min_rows_per_leaf"]),
            feature_fraction=rng.uniform(*SEARCH_SPACE["feature_fraction"]),
            row_fraction=rng.uniform(*SEARCH_SPACE["row_fraction"]),
            max_rounds=rounds, seed=seed + i))
    return out


# Preparation -------------------------------------------------------------------------------------

def prepare_rows(current: DataFrame, route_rules: DataFrame, seed: int = 42,
                 fraction: float = 0.2) -> DataFrame:
    """Cleaned rows with split, model features, label and validation flag, written once."""
    clean = clean_training_rows(current)
    split = encoding.stratified_split(clean, seed=seed, fraction=fraction)
    rows = features.model_features(split, route_rules)
    rows = rows.withColumns({"label": cost_label(), "is_validation": F.col("split") == "validation"})
    return materialize(rows)


@dataclass
class PreparedData:
    rows: DataFrame
    cost_encoder: FeatureEncoder
    days_encoder: FeatureEncoder
    cost_data: DataFrame
    days_data: DataFrame


ENCODED = ["shipment_id", "carrier", "origin_warehouse", "destination", "distance_miles", "weight_kg", "cost",
           "transit_days", "label", "is_validation", "split", "features"]
#: The column that a row needs to count for a target.
TARGETS = {"cost": "label", "days": "transit_days"}


def encode(rows: DataFrame) -> PreparedData:
    """Fit both encoders on training rows, in one go, and encode every row once for each target."""
    train = rows.where(~F.col("is_validation"))
    days_enc = FeatureEncoder.fit(train, "days")
    cost_enc = days_enc.for_cost()
    cost_data = materialize(cost_enc.transform(rows.where(F.col("label").isNotNull())).select(*ENCODED))
    days_data = materialize(days_enc.transform(rows.where(F.col("transit_days").isNotNull())).select(*ENCODED))
    return PreparedData(rows, cost_enc, days_enc, cost_data, days_data)


# Tuning and cross-validation -------------------------------------------------------------------------

def _rmse(df: DataFrame, actual: str, pred: str) -> float:
    v = df.agg(F.sqrt(F.avg(F.pow(F.col(actual) - F.col(pred), 2)))).first()[0]
    return float(v) if v is not None else math.nan


def evaluate_cost_settings(data: DataFrame, s: TreeSettings) -> float:
    model = fit_cost_gbt(data, s)
    return _rmse(predict_cost(model, data.where("is_validation")), "cost", "pred_cost")


def evaluate_days_settings(data: DataFrame, s: TreeSettings) -> float:
    model = fit_poisson_boost(data, s)
    return _rmse(model.transform(data.where("is_validation")), "transit_days", "pred_days")


def tune(data: DataFrame, target: str, seed: int = 42, trials: int = 30, rounds: int = 20,
         parallelism: int = 4) -> DataFrame:
    """Seeded random search: one distributed fit per trial, several trials at a time."""
    settings = sample_settings(seed if target == "cost" else seed + 1000, trials, rounds)
    run = evaluate_cost_settings if target == "cost" else evaluate_days_settings
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scores = list(pool.map(lambda s: run(data, s), settings))
    finite = [(r, i) for i, r in enumerate(scores) if not math.isnan(r)]
    best = min(finite)[1] if finite else 0
    rows = [(target, i, s.learning_rate, s.max_depth, s.min_rows_per_leaf, s.feature_fraction, s.row_fraction,
             scores[i], i == best) for i, s in enumerate(settings)]
    schema = ("target string, trial int, learning_rate double, max_depth int, min_rows_per_leaf int, "
              "feature_fraction double, row_fraction double, rmse double, is_best boolean")
    return data.sparkSession.createDataFrame(rows, schema)


def best_settings(trials: DataFrame, final: TreeSettings) -> TreeSettings:
    """The settings of the best trial, with the stopping rule and seed of ``final``."""
    b = trials.where("is_best").first()
    return replace(final, learning_rate=b["learning_rate"], max_depth=b["max_depth"],
                   min_rows_per_leaf=b["min_rows_per_leaf"], feature_fraction=b["feature_fraction"],
                   row_fraction=b["row_fraction"])


def encode_fold(train: DataFrame, fold: int, target: str) -> DataFrame:
    """Encodes the rows of all folds with counts, means, scales and vocabularies of the other folds only.

    ``is_validation`` marks the rows of ``fold``. Their targets have no part in any feature.
    """
    rows = train.where(F.col(TARGETS[target]).isNotNull()).withColumn("is_validation", F.col("fold") == fold)
    encoder = FeatureEncoder.fit(train.where(F.col("fold") != fold), target)
    return materialize(encoder.transform(rows).select(*ENCODED), "fold")


def cross_validate(rows: DataFrame, target: str, settings: TreeSettings, seed: int = 42, folds: int = 5,
                   parallelism: int = 4) -> DataFrame:
    """RMSE per fold of the training split, in dollars or days, with mean and population deviation.

    ``rows`` are the prepared rows before encoding, because every fold has encoders of its own.
    """
    train = materialize(encoding.assign_folds(rows.where(~F.col("is_validation")), seed=seed, folds=folds), "folds")

    def one(k: int) -> float:
        encoded = encode_fold(train, k, target)
        fit_rows, held = encoded.where(~F.col("is_validation")), encoded.where("is_validation")
        if target == "cost":
            return _rmse(predict_cost(fit_cost_gbt(fit_rows, settings), held), "cost", "pred_cost")
        return _rmse(fit_poisson_boost(fit_rows, settings).transform(held), "transit_days", "pred_days")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scores = list(pool.map(one, range(folds)))
    mean = sum(scores) / len(scores)
    std = math.sqrt(sum((s - mean) ** 2 for s in scores) / len(scores))
    return rows.sparkSession.createDataFrame([(target, k, scores[k], mean, std) for k in range(folds)],
                                             "target string, fold int, rmse double, rmse_mean double, rmse_std double")


# Segment and pooled models ----------------------------------------------------------------------------

def fit_segment_models(cost_data: DataFrame, settings: TreeSettings) -> tuple[dict, DataFrame]:
    """DHL segment models where each segment has enough training rows; returns models and counts."""
    train = cost_data.where(~F.col("is_validation"))
    counts = segment_training_counts(train)
    trained = [r["segment"] for r in counts.collect() if r["trained"]]
    with ThreadPoolExecutor(max_workers=max(1, len(trained))) as pool:
        fitted = pool.map(lambda name: fit_cost_gbt(cost_data.where(segment_condition(name)), settings), trained)
        return dict(zip(trained, fitted)), counts


def fit_pooled_model(cost_data: DataFrame, settings: TreeSettings):
    """One cost model for the six named non-DHL carriers; stopping uses their validation rows."""
    rows = cost_data.where(pooled_condition())
    if rows.where(~F.col("is_validation")).limit(1).count() == 0:
        return None
    return fit_cost_gbt(rows, settings)


def score_with_segments(rows: DataFrame, global_model, segment_models: dict, pooled_model) -> DataFrame:
    """Global price for every row, plus the routed specialised price (NULL when 'global')."""
    trained = {name: True for name in segment_models}
    trained["pooled"] = pooled_model is not None
    routed = route_to_model(predict_cost(global_model, rows, "cost_global"), trained)
    parts = [routed.where(F.col("model") == "global").withColumn("cost_segment", F.lit(None).cast("double"))]
    for name, model in [*segment_models.items(), ("pooled", pooled_model)]:
        if model is not None:
            parts.append(predict_cost(model, routed.where(F.col("model") == name), "cost_segment"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The whole run ------------------------------------------------------------------------------------------

def train_cost_transit_models(current: DataFrame, route_rules: DataFrame, out_dir: str,
                              options: TrainingOptions | None = None) -> DataFrame:
    """Train, calibrate, evaluate and save everything under ``out_dir``; returns the per-carrier
    validation errors (also written as a headed CSV)."""
    o = options or TrainingOptions()
    spark = current.sparkSession
    with _stage("clean and split"):
        rows = prepare_rows(current, route_rules, seed=o.seed, fraction=o.validation_fraction)
    with _stage("encode"):
        prep = encode(rows)
    cost_s, days_s = o.cost_settings, o.days_settings
    trials = None
    if o.tune_trials > 0:
        with _stage("tune"):
            tc = tune(prep.cost_data, "cost", o.seed, o.tune_trials, o.trial_rounds, o.parallelism)
            td = tune(prep.days_data, "days", o.seed, o.tune_trials, o.trial_rounds, o.parallelism)
            trials = tc.unionByName(td)
    if trials is not None:
        cost_s = best_settings(trials.where(F.col("target") == "cost"), cost_s)
        days_s = best_settings(trials.where(F.col("target") == "days"), days_s)
    with _stage("models"), ThreadPoolExecutor(max_workers=4) as pool:
        fits = [pool.submit(fit_cost_gbt, prep.cost_data, cost_s), pool.submit(fit_poisson_boost, prep.days_data, days_s),
                pool.submit(fit_segment_models, prep.cost_data, o.segment_settings),
                pool.submit(fit_pooled_model, prep.cost_data, o.pooled_settings)]
        cost_model, days_model, (segment_models, segment_counts), pooled_model = [fit.result() for fit in fits]

    val = prep.cost_data.where("is_validation")
    scored = score_with_segments(val, cost_model, segment_models, pooled_model)
    days_val = days_model.transform(prep.days_data.where("is_validation")).select("shipment_id", "pred_days")
    scored = materialize(scored.join(days_val, "shipment_id", "left").withColumnsRenamed(
        {"cost_global": "pred_cost", "cost_segment": "seg_cost"}))

    cost_factors = cal.fit_cost_calibration(scored)
    day_offsets = cal.fit_transit_calibration(scored)
    weights = cal.fit_blend_weights(scored)
    evaluated = cal.blend_predictions(cal.apply_calibration(scored, cost_factors, day_offsets, route_rules), weights)
    per_carrier = cal.evaluate_by_carrier(evaluated).orderBy("carrier")
    overall = cal.evaluate_overall(evaluated)

    # Save models, fitted tables and reports.
    prep.cost_encoder.save(artifacts.part(out_dir, "cost_encoder"))
    prep.days_encoder.save(artifacts.part(out_dir, "days_encoder"))
    cost_model.write().overwrite().save(artifacts.part(out_dir, "cost_model"))
    days_model.save(artifacts.part(out_dir, "days_model"), spark)
    for name, model in segment_models.items():
        model.write().overwrite().save(artifacts.part(out_dir, f"segment_{name}"))
    if pooled_model is not None:
        pooled_model.write().overwrite().save(artifacts.part(out_dir, "segment_pooled"))
    artifacts.write_table(segment_counts, out_dir, "segment_counts")
    calibration = (cost_factors.select("carrier", "multiplier")
                   .join(day_offsets.select("carrier", "additive"), "carrier", "full"))
    artifacts.write_table(calibration, out_dir, "calibration")
    artifacts.write_table(weights, out_dir, "blend_weights")
    if trials is not None:
        artifacts.write_table(trials, out_dir, "tuning_trials")
    artifacts.write_csv_report(per_carrier, out_dir, "carrier_performance")
    o_row = overall.first()
    meta = {
        "trained_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        "seed": o.seed,
        "cost_settings": json.loads(cost_s.to_json()),
        "days_settings": json.loads(days_s.to_json()),
        "cost_features": prep.cost_encoder.numeric_features,
        "days_features": prep.days_encoder.numeric_features,
        "route_hash_slots": config.ROUTE_HASH_SLOTS,
        "segment_models": sorted(segment_models) + (["pooled"] if pooled_model is not None else []),
        "validation": {k: o_row[k] for k in ("samples", "rmse_cost_calibrated", "rmse_cost_adaptive",
                                             "rmse_transit_days")},
    }
    artifacts.write_json_row(spark.createDataFrame([(json.dumps(meta),)], "metadata string"), out_dir, "metadata")
    artifacts.mark_complete(spark, out_dir)
    return spark.read.option("header", True).option("inferSchema", True).csv(
        artifacts.part(out_dir, "carrier_performance")).select(
        F.col("carrier").cast("string"), F.col("samples").cast("bigint"),
        F.col("rmse_cost_calibrated").cast("double"), F.col("rmse_cost_adaptive").cast("double"),
        F.col("rmse_transit_days").cast("double"))


# Loading a saved bundle ---------------------------------------------------------------------------------

@dataclass
class ModelBundle:
    path: str
    cost_encoder: FeatureEncoder
    days_encoder: FeatureEncoder | None
    cost_model: object
    days_model: PoissonBoostModel | None
    segment_models: dict
    pooled_model: object | None
    calibration: DataFrame | None
    metadata: dict


def load_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """Load a complete bundle. The cost encoder and cost model are required; metadata,
    calibration, the transit model and segment models may be absent, but a part that is there and
    can't be read raises."""
    from pyspark.ml.regression import GBTRegressionModel

    if not artifacts.is_complete(spark, path):
        raise FileNotFoundError(f"no complete model bundle at {path}")
    cost_encoder = FeatureEncoder.load(spark, artifacts.part(path, "cost_encoder"))
    cost_model = GBTRegressionModel.load(artifacts.part(path, "cost_model"))

    def optional(name, load):
        return load(artifacts.part(path, name)) if artifacts.has_part(spark, path, name) else None

    days_encoder = optional("days_encoder", lambda p: FeatureEncoder.load(spark, p))
    days_model = optional("days_model", lambda p: PoissonBoostModel.load(spark, p))
    segments = {name: model for name in SEGMENT_RULES
                if (model := optional(f"segment_{name}", GBTRegressionModel.load)) is not None}
    pooled = optional("segment_pooled", GBTRegressionModel.load)
    calibration = optional("calibration", spark.read.parquet)
    meta_row = optional("metadata", lambda p: spark.read.json(p).first())
    metadata = json.loads(meta_row["metadata"]) if meta_row is not None else {}
    return ModelBundle(path, cost_encoder, days_encoder, cost_model, days_model, segments, pooled, calibration,
                       metadata)
