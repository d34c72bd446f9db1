"""Choosing the tree settings of each offer head on validation users."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.operators.features import encoding_stages
from offerkit.operators.training import keyed_split
from offerkit.plans.model import PreparedTraining, classifier, fit_heads, fit_offer_model, regressor, save_model
from offerkit.session import fresh_dir
from offerkit.sources.tables import read_table
from offerkit.spec import DEFAULT_SPEC, OfferSpec, TreeSettings

#: Candidate settings beside each head's stated depth.
SHALLOW, GAINS = 3, (0.0, 0.1)


@dataclass(frozen=True)
class Trial:
    """One head fitted with candidate settings, and its score on validation users."""

    target: str
    settings: TreeSettings
    metric: str
    value: float | None
    model: Model | None = field(default=None, compare=False, repr=False)

    def preference(self) -> tuple:
        """Smallest for the best trial: by score, then shallower trees, then more gain per split."""
        missing = self.value is None
        score = 0.0 if missing else self.value if self.metric == "rmse" else -self.value
        return missing, score, self.settings.max_depth, -self.settings.min_info_gain


def candidates(spec: OfferSpec) -> list[tuple[str, TreeSettings]]:
    """Every head with each combination of depth and least gain to try."""
    return [
        (target, replace(spec.settings(target), max_depth=depth, min_info_gain=gain))
        for target in (*spec.regression_heads, *spec.labels)
        for depth in sorted({SHALLOW, spec.settings(target).max_depth})
        for gain in GAINS
    ]


def rank_auc(scored: DataFrame, label: str, probability: str) -> float | None:
    """The chance that a positive row ranks above a negative one, ties counting half; none with one class."""
    classes = scored.agg(F.min(label).alias("low"), F.max(label).alias("high")).first()
    if classes.low == classes.high:
        return None
    # No bins: the curve has a point for each distinct probability.
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=probability, numBins=0).evaluate(scored)


def try_settings(encoder: PipelineModel, train: DataFrame, validation: DataFrame, spec: OfferSpec = DEFAULT_SPEC,
                 parallelism: int = 8) -> list[Trial]:
    """Fit every candidate for the heads of ``spec`` on ``train`` and score it on ``validation``."""
    tried = candidates(spec)
    estimators = [
        regressor(target, spec.regression_heads[target], s) if target in spec.regression_heads else classifier(target, s)
        for target, s in tried
    ]
    models = fit_heads(encoder, train, estimators, spec, parallelism)
    held_out = encoder.transform(validation).persist()

    def trial(numbered: tuple[int, tuple[str, TreeSettings]]) -> Trial:
        number, (target, settings) = numbered
        scored = models[number].transform(held_out)
        if target in spec.regression_heads:
            error = F.sqrt(F.avg(F.pow(F.col(target) - F.col(spec.regression_heads[target]), 2)))
            return Trial(target, settings, "rmse", scored.agg(error.alias("rmse")).first().rmse, models[number])
        return Trial(target, settings, "auc", rank_auc(scored, target, f"probability_{target}"), models[number])

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            return list(pool.map(trial, enumerate(tried)))
    finally:
        held_out.unpersist()


def best_trials(trials: list[Trial]) -> dict[str, Trial]:
    """The preferred trial of each head."""
    best: dict[str, Trial] = {}
    for trial in sorted(trials, key=Trial.preference):
        best.setdefault(trial.target, trial)
    return best


def is_validation(spec: OfferSpec = DEFAULT_SPEC) -> Column:
    """Whether a training user belongs to the fifth on which settings are compared."""
    return keyed_split(F.col(spec.id_column), seed=43, train_share=0.2) == "train"


def tune(users: DataFrame, spec: OfferSpec = DEFAULT_SPEC) -> tuple[OfferSpec, list[Trial], int]:
    """Choose each head's settings on a fifth of the training users, seen by none of the trials' fits.

    Returns the spec with the chosen settings, all trials and the number of validation rows."""
    training = users.where(keyed_split(F.col(spec.id_column)) == "train")
    prepared = PreparedTraining(training, spec, side=F.when(is_validation(spec), "test").otherwise("train"))
    encoder = Pipeline(stages=encoding_stages(spec)).fit(prepared.train)
    trials = try_settings(encoder, prepared.train, prepared.test, spec)
    tuned = {target: trial.settings for target, trial in best_trials(trials).items()}
    return replace(spec, tuned=tuned), trials, prepared.test.count()


def tune_offer_model(spark: SparkSession, data_dir: str, model_path: str | None = None, spec: OfferSpec = DEFAULT_SPEC) -> DataFrame:
    """Choose each head's tree settings, then fit all heads with them on the whole training
    split and save that model. Returns one row per head and candidate."""
    users = read_table(spark, data_dir, "user_experience")
    tuned, trials, rows = tune(users, spec)
    prepared = PreparedTraining(users, tuned)
    model = fit_offer_model(prepared.train, tuned, fills=prepared.fills)
    save_model(model, model_path or os.path.join(fresh_dir(spark, "tuned_offer_models"), "model"))
    return spark.createDataFrame(
        [
            (t.target, t.settings.max_depth, t.settings.min_info_gain, t.metric, t.value, rows, tuned.tuned[t.target] == t.settings)
            for t in trials
        ],
        "target string, max_depth int, min_gain double, metric string, value double, validation_rows bigint, chosen boolean",
    )
