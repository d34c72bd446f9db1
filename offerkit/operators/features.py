"""Feature encoding: category numbering, one-hot blocks, assembly and scaling.

Built from stock MLlib stages so that a fitted encoder saves and loads with
the model and needs no custom code. The stages are fitted on past users and
applied unchanged to registrations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerkit.spec import DEFAULT_SPEC, UNKNOWN, OfferSpec

FEATURES = "features"
SCALED = "scaled_features"


def encoding_stages(spec: OfferSpec = DEFAULT_SPEC, fills: dict | None = None) -> list:
    """Indexer, encoder, assembler and scaler for the spec's features.

    Categories are numbered by descending frequency, ties in code-point
    order; a value not seen at fit time gets index k, whose one-hot slot is
    the dropped last one, so it encodes as an all-zero block. Slots are
    divided by their sample deviation without centring (a constant slot
    becomes 0).

    With ``fills`` (a value for each integer attribute), the first stage also fills
    missing attributes: these with their values, categories with `UNKNOWN`. A model
    with such a stage scores incomplete users as training would have seen them.
    """
    spec.check()
    cats = list(spec.categories)
    # Category values become non-empty keys ('=' + value) so that an empty
    # string is an ordinary category; the shared prefix keeps their order.
    keys = ", ".join(f"concat('=', `{c}`) AS `{c}_key`" for c in cats)
    if fills is None:
        rows = "__THIS__"
    else:
        values = {c: f"'{UNKNOWN}'" for c in cats} | {c: repr(fills[c]) for c in spec.integers if c in fills}
        filled = ", ".join(f"coalesce(`{c}`, {v}) AS `{c}`" for c, v in values.items())
        rows = f"(SELECT * EXCEPT ({', '.join(f'`{c}`' for c in values)}), {filled} FROM __THIS__)"
    keyer = SQLTransformer(statement=f"SELECT *, {keys} FROM {rows}")
    indexer = StringIndexer(
        inputCols=[f"{c}_key" for c in cats],
        outputCols=[f"{c}_index" for c in cats],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in cats],
        outputCols=[f"{c}_vec" for c in cats],
        dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in cats] + list(spec.integers), outputCol=FEATURES, handleInvalid="error"
    )
    scaler = StandardScaler(inputCol=FEATURES, outputCol=SCALED, withStd=True, withMean=False)
    return [keyer, indexer, encoder, assembler, scaler]


def fit_encoder(filled: DataFrame, spec: OfferSpec = DEFAULT_SPEC) -> PipelineModel:
    """Fit the encoding stages on a filled training table."""
    return Pipeline(stages=encoding_stages(spec)).fit(filled)


def scaled_feature_array(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("features", vector_to_array(F.col(SCALED)))


def index_categories(filled: DataFrame, columns) -> DataFrame:
    """(column_name, category, frequency, category_index) for each category of each column.

    Index 0 is the most frequent value, ties by code-point order; the ranking
    window is partitioned by column over already-aggregated distinct values.
    """
    long = filled.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in columns]))
    )
    counts = long.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("frequency"))
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("category").asc())
    return counts.withColumn("category_index", (F.row_number().over(w) - 1).cast("int"))
