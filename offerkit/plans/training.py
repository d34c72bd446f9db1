"""Jobs over past users: profiling, cleaning, splitting, encoding and the offer model."""

from __future__ import annotations

import hashlib
import os
import threading

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.operators import training as T
from offerkit.operators.features import SCALED, fit_encoder, index_categories as index_categories_op
from offerkit.operators.messages import valid_registrations_fast
from offerkit.operators.offers import balanced_accuracy
from offerkit.plans.model import PreparedTraining, fit_offer_model, load_model, save_model
from offerkit.session import path_exists, work_dir
from offerkit.sources.csv import read_training_table
from offerkit.sources.tables import read_table, table_path
from offerkit.spec import DEFAULT_SPEC, FUNCTION_LABELS, PREDICTION_COLUMNS, OfferSpec


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_experience")


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and null count of every training column."""
    return T.profile_nulls(_users(spark, data_dir))


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, deviation, minimum and maximum of every training column."""
    return T.profile_summary(_users(spark, data_dir))


def impute_numeric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table with missing numeric values filled with column means."""
    return T.impute_numeric_means(_users(spark, data_dir))


def fill_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table with missing categories set to 'Unknown'."""
    return T.fill_unknown_categories(_users(spark, data_dir))


def derive_function_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six 0/1 optional-feature labels per past user."""
    return T.derive_function_labels(_users(spark, data_dir))


def training_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each optional feature is used among past users."""
    return T.training_label_balance(_users(spark, data_dir))


def split_train_test_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test assignment of each past user by a seeded hash of the id."""
    return T.split_train_test_keyed(_users(spark, data_dir))


def split_train_test_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random 80/20 assignment of each training row."""
    return T.split_train_test_random(_users(spark, data_dir))


def approx_training_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of every numeric training column, in one pass."""
    return T.approx_quantiles(_users(spark, data_dir))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency rank of every category value of the seven category columns."""
    filled = T.fill_unknown_categories(_users(spark, data_dir))
    return index_categories_op(filled, DEFAULT_SPEC.categories)


def _whole_table_encoder(users: DataFrame, spec: OfferSpec = DEFAULT_SPEC):
    filled = T.fill_unknown_categories(T.impute_numeric_means(users), spec.categories)
    return filled, fit_encoder(filled, spec)


def encode_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled feature vector of every past user (encodings fitted on all of them)."""
    filled, encoder = _whole_table_encoder(_users(spark, data_dir))
    return encoder.transform(filled).select("user_id", vector_to_array(F.col(SCALED)).alias("features"))


def encode_registration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled feature vector of every valid sign-up, with encodings fitted on past users."""
    _, encoder = _whole_table_encoder(_users(spark, data_dir))
    valid = valid_registrations_fast(read_table(spark, data_dir, "registration_log"))
    return encoder.transform(valid).select(
        "partition", "offset", "user_id", vector_to_array(F.col(SCALED)).alias("features")
    )


# ---------------------------------------------------------------- the model

class TrainingResult:
    """A fitted model with its hold-out metrics and the training-table profile."""

    def __init__(self, model: PipelineModel, prepared: PreparedTraining, metrics: DataFrame,
                 nulls: DataFrame, summary: DataFrame):
        self.model = model
        self.prepared = prepared
        self.metrics = metrics
        self.nulls = nulls
        self.summary = summary


def evaluate(model: PipelineModel, test: DataFrame, spec: OfferSpec = DEFAULT_SPEC) -> DataFrame:
    """RMSE of each regressor and AUC (from hard predictions) of each classifier on ``test``."""
    scored = model.transform(test)
    aggs, parts = [F.count(F.lit(1)).alias("__n")], []
    for target, pred in spec.regression_heads.items():
        aggs.append(F.sqrt(F.avg(F.pow(F.col(target).cast("double") - F.col(pred), 2))).alias(f"{target}__v"))
        parts.append((target, "rmse"))
    for label in spec.labels:
        auc, _ = balanced_accuracy(F.col(label), F.col(f"predicted_{label}") > 0.5, F.lit(True))
        aggs.append(auc.alias(f"{label}__v"))
        parts.append((label, "auc"))
    rows = [
        F.struct(F.lit(t).alias("target"), F.lit(m).alias("metric"), F.col(f"{t}__v").cast("double").alias("value"),
                 F.col("__n").alias("test_rows"))
        for t, m in parts
    ]
    return scored.agg(*aggs).select(F.inline(F.array(*rows)))


def evaluate_probabilities(model: PipelineModel, test: DataFrame, spec: OfferSpec = DEFAULT_SPEC) -> dict[str, float | None]:
    """AUC of each classifier from its probability of use on ``test``; none where only one class occurs."""
    scored = model.transform(test)
    classes = scored.agg(*[F.count_distinct(label).alias(label) for label in spec.labels]).first()
    return {
        label: BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=f"probability_{label}").evaluate(scored)
        if classes[label] == 2 else None
        for label in spec.labels
    }


def train_offer_model_job(spark: SparkSession, input_path: str, model_path: str,
                          spec: OfferSpec = DEFAULT_SPEC) -> TrainingResult:
    """Read the training table, profile it, split it by id, fill it from the train
    split, fit the eight heads, evaluate them on the test split and save the model."""
    users = read_training_table(spark, input_path)
    nulls = T.profile_nulls(users).persist()
    summary = T.profile_summary(users).persist()
    nulls.count(), summary.count()
    prepared = PreparedTraining(users, spec)
    model = fit_offer_model(prepared.train, spec, fills=prepared.fills)
    save_model(model, model_path)
    # The profile of the data the model was fitted on is kept inside the
    # model folder (ignored when loading), so replacing the model replaces it.
    nulls.write.parquet(f"{model_path.rstrip('/')}/profile/nulls")
    summary.write.parquet(f"{model_path.rstrip('/')}/profile/summary")
    metrics = evaluate(model, prepared.test, spec)
    return TrainingResult(model, prepared, metrics, nulls, summary)


_MODELS: dict = {}
_LOCK = threading.Lock()


def model_path_for(spark: SparkSession, data_dir: str, spec: OfferSpec = DEFAULT_SPEC) -> str:
    """Where the model of ``data_dir``'s training table is kept.

    The path depends on the model's settings and on the table's files, their sizes
    and times, so changed data or settings get a model of their own."""
    columns = [f"_metadata.{c}" for c in ("file_path", "file_size", "file_modification_time")]
    files = _users(spark, data_dir).select(*columns).distinct()
    identity = files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]
    digest = hashlib.sha1(repr((spec, identity)).encode()).hexdigest()[:16]
    return os.path.join(work_dir(spark), "offer_models", digest)


def offer_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved offer model for ``data_dir``, trained and saved on first use,
    then loaded once and reused by every job of the session."""
    path = model_path_for(spark, data_dir)
    key = (spark.sparkContext.applicationId, path)
    with _LOCK:
        if key in _MODELS:
            return _MODELS[key]
        if not path_exists(spark, os.path.join(path, "metadata")):
            train_offer_model_job(spark, table_path(data_dir, "user_experience"), path)
        model = load_model(path)
        _MODELS[key] = model
        return model


def train_offer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the eight heads on past users, save the model and return hold-out metrics."""
    path = model_path_for(spark, data_dir)
    with _LOCK:
        _MODELS.pop((spark.sparkContext.applicationId, path), None)
    return train_offer_model_job(spark, table_path(data_dir, "user_experience"), path).metrics


def _test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = PreparedTraining(_users(spark, data_dir))
    return offer_model(spark, data_dir).transform(prepared.test)


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out users' filled total payments and the price head's prediction."""
    return _test_predictions(spark, data_dir).select("user_id", "total_payments_usd", "predicted_cost")


def train_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out users' filled subscription days and the length head's prediction."""
    return _test_predictions(spark, data_dir).select("user_id", "subscription_days_amount", "predicted_subscription")


def train_function_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held-out user and optional feature: label, 0/1 prediction and probability of use."""
    scored = _test_predictions(spark, data_dir)
    parts = [
        F.struct(
            F.lit(label).alias("label_name"),
            F.col(label).cast("int").alias("label"),
            F.col(f"predicted_{label}").alias("prediction"),
            vector_to_array(F.col(f"probability_{label}"))[1].alias("probability"),
        )
        for label in FUNCTION_LABELS
    ]
    return scored.select("user_id", F.inline(F.array(*parts)))


def save_and_reload_offer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model over any earlier copy, load it back once and score the test split."""
    model = offer_model(spark, data_dir)
    path = os.path.join(work_dir(spark), "saved_offer_models", hashlib.sha1(data_dir.encode()).hexdigest()[:16])
    save_model(model, path)
    reloaded = load_model(path)
    prepared = PreparedTraining(_users(spark, data_dir))
    return reloaded.transform(prepared.test).select("user_id", *PREDICTION_COLUMNS)
