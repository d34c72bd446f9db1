"""Making the predicted chance of using an optional feature match how often users really do."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.operators.features import encoding_stages
from offerkit.operators.training import keyed_split
from offerkit.plans.model import PreparedTraining, save_model
from offerkit.plans.tuning import best_trials, is_validation, try_settings
from offerkit.session import fresh_dir
from offerkit.sources.tables import read_table
from offerkit.spec import DEFAULT_SPEC, OfferSpec


def calibrated_column(label: str) -> str:
    return f"calibrated_{label}"


def prepare(users: DataFrame, spec: OfferSpec = DEFAULT_SPEC) -> PreparedTraining:
    """Past users as 'train' (classifiers), 'validation' (calibration) and 'test' rows, filled from the first."""
    held_out = keyed_split(F.col(spec.id_column)) == "test"
    side = F.when(held_out, "test").when(is_validation(spec), "validation").otherwise("train")
    return PreparedTraining(users, spec, side=side)


def fit_calibrated_classifiers(prepared: PreparedTraining, spec: OfferSpec = DEFAULT_SPEC) -> PipelineModel:
    """One classifier per optional feature, each followed by an isotonic regression of its probability.

    Each classifier is the best of those tried with different tree settings: they were fitted on
    the train rows and compared on the validation rows. The regressions are fitted on the
    validation rows, which the classifiers have not seen; there must be at least one. The
    model fills missing attributes itself."""
    spec = replace(spec, regression_heads={})
    encoder = Pipeline(stages=encoding_stages(spec, prepared.fills)).fit(prepared.train)
    held_out = prepared.table.where(F.col("split") == "validation")
    best = best_trials(try_settings(encoder, prepared.train, held_out, spec))
    classifiers = PipelineModel(stages=[*encoder.stages, *[best[label].model for label in spec.labels]])
    columns = [c for label in spec.labels for c in (label, f"probability_{label}")]
    validation = classifiers.transform(held_out).select(*columns).persist()
    try:
        calibrations = [
            IsotonicRegression(featuresCol=f"probability_{label}", featureIndex=1, labelCol=label,
                               predictionCol=calibrated_column(label)).fit(validation)
            for label in spec.labels
        ]
    finally:
        validation.unpersist()
    return PipelineModel(stages=[*classifiers.stages, *calibrations])


def calibrate_function_probabilities(spark: SparkSession, data_dir: str, model_path: str | None = None,
                                     spec: OfferSpec = DEFAULT_SPEC) -> DataFrame:
    """Tune and calibrate the classifiers of optional features and save them as one model.

    Returns each validation and test row's label and its probability before and after."""
    users = read_table(spark, data_dir, "user_experience")
    prepared = prepare(users, spec)
    model = fit_calibrated_classifiers(prepared, spec)
    save_model(model, model_path or os.path.join(fresh_dir(spark, "calibrated_classifiers"), "model"))
    scored = model.transform(prepared.table.where(F.col("split") != "train"))
    parts = [
        F.struct(
            F.lit(label).alias("label_name"),
            "split",
            F.col(label).alias("label"),
            vector_to_array(F.col(f"probability_{label}"))[1].alias("probability"),
            F.col(calibrated_column(label)).alias("calibrated"),
        )
        for label in spec.labels
    ]
    return scored.select(F.col(spec.id_column).cast("bigint").alias("user_id"), F.inline(F.array(*parts)))
