"""The training table as CSV: a header row and inferred column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Quoted empty fields are read as this marker first, so that they stay
# distinguishable from unquoted empty fields (nulls), then become ''.
_EMPTY_MARK = "\u0001"


def scan_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a CSV with a header row; types are inferred unless ``schema`` is given.

    Empty fields read as null, quoted empty strings as '', and ``NaN`` as NaN.
    """
    reader = spark.read.option("header", "true").option("nanValue", "NaN").option("emptyValue", _EMPTY_MARK)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_training_table(spark: SparkSession, path: str) -> DataFrame:
    """The training table from CSV (inferred types) or Parquet, by file name."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return scan_csv(spark, path)
