"""Stored linear model sets as four tables.

* ``model_vocabulary(stage, model_group, field, term, term_index, idf)``
* ``model_weights(stage, model_group, fold, label, term_index, weight)`` - sparse, missing is 0
* ``model_classes(stage, model_group, fold, label, intercept, platt_a, platt_b)``
* ``model_groups(stage, model_group, status, excluded_labels, holdout_macro_f1)``

``fold`` -1 is the final model; folds 0..k-1 are calibration models. ``model_group`` is '*' for
the global stages and the category name for per-category stages. Models are tables, so scoring
is a join and every engine can read them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODEL_TABLES = ("model_vocabulary", "model_weights", "model_classes", "model_groups")

VOCABULARY_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType(), False),
    T.StructField("model_group", T.StringType(), False),
    T.StructField("field", T.StringType(), False),
    T.StructField("term", T.StringType(), False),
    T.StructField("term_index", T.IntegerType(), False),
    T.StructField("idf", T.DoubleType(), False),
])
WEIGHTS_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType(), False),
    T.StructField("model_group", T.StringType(), False),
    T.StructField("fold", T.IntegerType(), False),
    T.StructField("label", T.StringType(), False),
    T.StructField("term_index", T.IntegerType(), False),
    T.StructField("weight", T.DoubleType(), False),
])
CLASSES_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType(), False),
    T.StructField("model_group", T.StringType(), False),
    T.StructField("fold", T.IntegerType(), False),
    T.StructField("label", T.StringType(), False),
    T.StructField("intercept", T.DoubleType(), False),
    T.StructField("platt_a", T.DoubleType(), True),
    T.StructField("platt_b", T.DoubleType(), True),
])
GROUPS_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType(), False),
    T.StructField("model_group", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("excluded_labels", T.ArrayType(T.StringType()), False),
    T.StructField("holdout_macro_f1", T.DoubleType(), True),
])
SCHEMAS = {
    "model_vocabulary": VOCABULARY_SCHEMA,
    "model_weights": WEIGHTS_SCHEMA,
    "model_classes": CLASSES_SCHEMA,
    "model_groups": GROUPS_SCHEMA,
}


class ModelStoreError(RuntimeError):
    """A global model or the index is missing from a model set."""


@dataclass(frozen=True)
class ModelSet:
    vocabulary: DataFrame
    weights: DataFrame
    classes: DataFrame
    groups: DataFrame

    def stage(self, stage: str) -> "ModelSet":
        """The tables restricted to one stage (a filter Catalyst pushes into the scans)."""
        tables = (self.vocabulary, self.weights, self.classes, self.groups)
        return ModelSet(*[df.where(F.col("stage") == stage) for df in tables])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_model_set(spark: SparkSession, data_dir: str, prefix: str = "") -> ModelSet:
    """Read the four model tables from ``data_dir``; exact copies of a row are dropped."""
    tables = {}
    for name in MODEL_TABLES:
        df = spark.read.parquet(f"{data_dir}/{prefix}{name}.parquet")
        tables[name] = conform(df, SCHEMAS[name]).dropDuplicates()
    return ModelSet(tables["model_vocabulary"], tables["model_weights"],
                    tables["model_classes"], tables["model_groups"])
