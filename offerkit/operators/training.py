"""Profiling and cleaning the training table of past users.

Statistics are computed with one aggregate per call (all columns at once);
only those scalars reach the driver, to become literal fill values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerkit.spec import CATEGORY_COLUMNS, FUNCTION_LABELS, NUMERIC_COLUMNS, UNKNOWN

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def _type(df: DataFrame, name: str):
    return df.schema[name].dataType


def _clean(df: DataFrame, name: str):
    """The column with NaN treated as missing (for float and double columns)."""
    c = F.col(name)
    if isinstance(_type(df, name), _FRACTIONAL):
        return F.when(~F.isnan(c), c)
    return c


def profile_nulls(df: DataFrame) -> DataFrame:
    """Column name, simple type name and null count of every column (NaN is a value)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f.name).alias("nulls"))
        for f in df.schema.fields
    ]
    return counts.select(F.inline(F.array(*pairs)))


def profile_summary(df: DataFrame) -> DataFrame:
    """count, mean, sample deviation, min and max of every column, typed.

    Numeric statistics skip nulls and NaN; string columns get code-point
    minimum and maximum. ``count`` counts non-null values, NaN included.
    """
    aggs, rows = [], []
    for f in df.schema.fields:
        name = f.name
        numeric = isinstance(f.dataType, _NUMERIC)
        text = isinstance(f.dataType, T.StringType)
        aggs.append(F.count(F.col(name)).alias(f"{name}__count"))
        if numeric:
            v = _clean(df, name).cast("double")
            aggs += [
                F.avg(v).alias(f"{name}__mean"),
                F.stddev_samp(v).alias(f"{name}__std"),
                F.min(v).alias(f"{name}__min"),
                F.max(v).alias(f"{name}__max"),
            ]
        if text:
            aggs += [F.min(name).alias(f"{name}__mint"), F.max(name).alias(f"{name}__maxt")]
        none_d, none_s = F.lit(None).cast("double"), F.lit(None).cast("string")
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"{name}__count").alias("count"),
                (F.col(f"{name}__mean") if numeric else none_d).alias("mean"),
                (F.col(f"{name}__std") if numeric else none_d).alias("stddev"),
                (F.col(f"{name}__min") if numeric else none_d).alias("min_number"),
                (F.col(f"{name}__max") if numeric else none_d).alias("max_number"),
                (F.col(f"{name}__mint") if text else none_s).alias("min_text"),
                (F.col(f"{name}__maxt") if text else none_s).alias("max_text"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def numeric_means(df: DataFrame, columns=NUMERIC_COLUMNS) -> dict:
    """Mean of each column over non-null, non-NaN values (None when it has none)."""
    cols = [c for c in columns if c in df.columns]
    row = df.agg(*[F.avg(_clean(df, c)).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fill_values(df: DataFrame, means: dict) -> dict:
    """Fill value per column: the mean, truncated toward zero for integer columns."""
    out = {}
    for c, m in means.items():
        if m is None:
            continue
        out[c] = int(m) if isinstance(_type(df, c), _INTEGRAL) else float(m)
    return out


def impute_means(df: DataFrame, fills: dict) -> DataFrame:
    """Replace null (and NaN) values with the given fill values; other columns unchanged."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in fills:
            missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, _FRACTIONAL) else c.isNull()
            exprs.append(F.when(missing, F.lit(fills[f.name]).cast(f.dataType)).otherwise(c).alias(f.name))
        else:
            exprs.append(c)
    return df.select(*exprs)


def impute_numeric_means(df: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """Fill missing numeric values with column means taken over the same table."""
    return impute_means(df, fill_values(df, numeric_means(df, columns)))


def fill_unknown_categories(df: DataFrame, columns=CATEGORY_COLUMNS, value: str = UNKNOWN) -> DataFrame:
    """Null category values become ``value``; empty strings and case are kept."""
    return df.fillna(value, subset=[c for c in columns if c in df.columns])


def label_expressions(mapping=FUNCTION_LABELS):
    return [F.when(F.col(counter) > 0, 1).otherwise(0).cast("int").alias(label) for label, counter in mapping.items()]


def derive_function_labels(df: DataFrame, mapping=FUNCTION_LABELS, keep=("user_id",)) -> DataFrame:
    """Six 0/1 labels: 1 when the usage counter is above 0, else 0 (null gives 0)."""
    return df.select(*keep, *label_expressions(mapping))


def training_label_balance(df: DataFrame, mapping=FUNCTION_LABELS) -> DataFrame:
    """How often each optional feature is used; verbatim copies count once."""
    rows = df.distinct()
    aggs = []
    for label, counter in mapping.items():
        aggs += [F.count(counter).alias(f"{label}__rows"), F.count_if(F.col(counter) > 0).alias(f"{label}__pos")]
    parts = [
        F.struct(
            F.lit(label).alias("label_name"),
            F.lit(counter).alias("counter_name"),
            F.col(f"{label}__rows").alias("rows"),
            F.col(f"{label}__pos").alias("positives"),
        )
        for label, counter in mapping.items()
    ]
    out = rows.agg(*aggs).select(F.inline(F.array(*parts)))
    return out.withColumn("positive_share", F.when(F.col("rows") > 0, F.col("positives") / F.col("rows")))


def keyed_split(id_col, seed: int = 42, train_share: float = 0.8):
    """'train' or 'test' from a seeded MD5 of the id: stable under any order or partitioning."""
    bound = format(int(round(train_share * 0x10000)), "04x")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.when(F.substring(digest, 1, 4) < F.lit(bound), F.lit("train")).otherwise(F.lit("test"))


def split_train_test_keyed(df: DataFrame, id_column: str = "user_id", seed: int = 42, train_share: float = 0.8) -> DataFrame:
    """One row per distinct id with its split."""
    ids = df.select(id_column).distinct()
    return ids.select(id_column, keyed_split(F.col(id_column), seed, train_share).alias("split"))


def split_train_test_random(df: DataFrame, id_column: str = "user_id", seed: int = 42, train_share: float = 0.8) -> DataFrame:
    """Each row independently to 'train' with probability ``train_share``."""
    return df.select(
        id_column, F.when(F.rand(seed) < train_share, F.lit("train")).otherwise(F.lit("test")).alias("split")
    )


def approx_quantiles(df: DataFrame, columns=NUMERIC_COLUMNS, probabilities=(0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of several columns in one aggregate (Greenwald-Khanna sketches).

    Rank error is at most n / accuracy; NaN and null are skipped.
    """
    cols = [c for c in columns if c in df.columns]
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    agg = df.agg(
        *[F.percentile_approx(_clean(df, c).cast("double"), probs, accuracy).alias(c) for c in cols]
    )
    parts = [
        F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"), F.col(c)[i].alias("value"))
        for c in cols
        for i, p in enumerate(probabilities)
    ]
    return agg.select(F.inline(F.array(*parts)))


def split_train_test(df: DataFrame, weights=(0.8, 0.2), seed: int = 42, key: str | None = None):
    """(train, test): by a seeded hash of ``key`` when given (stable under any
    partitioning), else by Spark's seeded ``randomSplit``."""
    share = weights[0] / sum(weights)
    if key is not None:
        side = keyed_split(F.col(key), seed, share)
        return df.where(side == "train"), df.where(side == "test")
    train, test = df.randomSplit(list(weights), seed)
    return train, test
