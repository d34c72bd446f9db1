"""Training, saving, loading and applying the offer model.

The model is one MLlib ``PipelineModel``: category indexer, one-hot
encoder, assembler, scaler, two gradient-boosted regressors (price and
length) and six gradient-boosted classifiers (optional features). The
encoder is fitted once, the training rows are encoded once and cached, and
the eight heads, which are independent, grow their trees in the same passes
over these rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoderModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerkit.operators.boosting import BoostedTrees, fit_together
from offerkit.operators.features import SCALED, encoding_stages
from offerkit.session import cache_memory, ensure_rdd_checkpoint_dir
from offerkit.operators.training import fill_unknown_categories, fill_values, impute_means, keyed_split, label_expressions, numeric_means
from offerkit.spec import DEFAULT_SPEC, NUMERIC_COLUMNS, OfferSpec, TreeSettings


# Per row, a tree's pass over the training rows reads several times the size of its features.
ROWS_PER_PARTITION = 100_000


def _trees(label: str, prediction: str, loss: str, t: TreeSettings, **columns: str) -> BoostedTrees:
    return BoostedTrees(
        featuresCol=SCALED,
        labelCol=label,
        predictionCol=prediction,
        loss=loss,
        maxIter=t.max_iter,
        maxDepth=t.max_depth,
        stepSize=t.step_size,
        subsamplingRate=t.subsampling_rate,
        minInstancesPerNode=t.min_instances_per_node,
        minInfoGain=t.min_info_gain,
        maxBins=t.max_bins,
        seed=t.seed,
        **columns,
    )


def regressor(label: str, prediction: str, t: TreeSettings) -> BoostedTrees:
    return _trees(label, prediction, "squared", t)


def classifier(label: str, t: TreeSettings) -> BoostedTrees:
    # Each head needs its own probability column to share one pipeline.
    return _trees(label, f"predicted_{label}", "logistic", t, probabilityCol=f"probability_{label}")


def heads(spec: OfferSpec = DEFAULT_SPEC) -> list:
    out = [regressor(t, p, spec.settings(t)) for t, p in spec.regression_heads.items()]
    out += [classifier(label, spec.settings(label)) for label in spec.labels]
    return out


class PreparedTraining:
    """The training table split by id, filled from the train split and labelled.

    ``side``, a column of 'train' and 'test', replaces the usual split."""

    def __init__(self, users: DataFrame, spec: OfferSpec = DEFAULT_SPEC, seed: int = 42, train_share: float = 0.8,
                 side: Column | None = None):
        self.spec = spec
        split = users.withColumn("split", keyed_split(F.col(spec.id_column), seed, train_share) if side is None else side)
        train_raw = split.where(F.col("split") == "train")
        self.fills = fill_values(users, numeric_means(train_raw, NUMERIC_COLUMNS))
        filled = fill_unknown_categories(impute_means(split, self.fills), spec.categories)
        self.table = filled.select("*", *label_expressions(spec.labels))
        self.train = self.table.where(F.col("split") == "train")
        self.test = self.table.where(F.col("split") == "test")


def heads_at_once(memory: int, rows: int, features: int, parallelism: int) -> int:
    """How many heads to fit at a time, at most ``parallelism``.

    Each keeps its own copy of the training rows in ``memory`` (bytes), with four bytes a
    feature. Copies that don't fit would go to disk and be read from there for every tree."""
    copy = rows * (4 * features + 80)
    return max(1, min(parallelism, int(0.6 * memory) // max(1, copy)))


def fit_heads(encoder: PipelineModel, train: DataFrame, estimators: list, spec: OfferSpec = DEFAULT_SPEC, parallelism: int = 8) -> list:
    """Fit independent ``estimators`` on training rows that are encoded once.

    Boosted trees share their passes over the rows. Other estimators are fitted as
    concurrent Spark jobs, as many at a time as memory allows.
    """
    ensure_rdd_checkpoint_dir(train.sparkSession)
    needed = [*spec.regression_heads, *spec.labels, SCALED]
    rows = train.count()
    # Tree fitting runs several small jobs per iteration, so small partitions cost
    # more than they gain; large ones leave cores idle and make a task read much.
    # Which rows a tree samples depends on the partitions, so these follow from the
    # data alone: any cluster fits the same model.
    encoded = (
        encoder.transform(train)
        .repartition(max(1, -(-rows // ROWS_PER_PARTITION)), spec.id_column)
        .sortWithinPartitions(spec.id_column)
        .select(*needed)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        if all(isinstance(e, BoostedTrees) for e in estimators):
            one_hot = next(s for s in encoder.stages if isinstance(s, OneHotEncoderModel))
            return fit_together(encoded, estimators, [size - 1 for size in one_hot.categorySizes])
        encoded.count()
        features = encoder.stages[-1].std.size
        with ThreadPoolExecutor(heads_at_once(cache_memory(train.sparkSession), rows, features, parallelism)) as pool:
            return list(pool.map(lambda est: est.fit(encoded), estimators))
    finally:
        encoded.unpersist()


def fit_offer_model(train: DataFrame, spec: OfferSpec = DEFAULT_SPEC, parallelism: int = 8, fills: dict | None = None) -> PipelineModel:
    """Fit encoder and eight heads on the (filled, labelled) training rows.

    With ``fills``, those used for these rows, the model fills missing attributes itself."""
    encoder = Pipeline(stages=encoding_stages(spec, fills)).fit(train)
    return PipelineModel(stages=list(encoder.stages) + fit_heads(encoder, train, heads(spec), spec, parallelism))


def save_model(model: PipelineModel, path: str) -> None:
    """Persist every fitted stage, replacing whatever is at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved model."""
    return PipelineModel.load(path)


def score(model: PipelineModel, df: DataFrame, upto: int | None = None) -> DataFrame:
    """Apply the model (or its first ``upto`` stages) to a table or a stream."""
    m = model if upto is None else PipelineModel(stages=model.stages[:upto])
    return m.transform(df)
