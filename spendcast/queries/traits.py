"""Preprocessing queries for the raw account features in the training and test snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.defaults import FORECAST_MONTH, TRAINING_MONTH
from spendcast.operators import preprocessing
from spendcast.sources.tables import read_table
from spendcast.sources.workspace import materialize

KEYS = ("customer_id", "year_month")
TEXT_TRAITS = ("segment", "postcode")
NUMERIC_TRAITS = ("credit_limit", "open_rate", "tax_rate")


def preprocess_snapshots(
    spark: SparkSession, data_dir: str, impute: bool = True
) -> DataFrame:
    """Label-encode text features consistently across both snapshots and optionally impute missing numbers with 0."""
    features = [*TEXT_TRAITS, *NUMERIC_TRAITS]
    traits = materialize(_read_snapshot_traits(spark, data_dir, *features), "traits")
    preprocessed = preprocessing.preprocess(traits, features, impute)
    return preprocessed.rows.withColumnsRenamed(
        {name: f"{name}_code" for name in preprocessed.text_columns}
    )


def shared_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text feature's categories with their codes and customer counts per snapshot."""
    counts = F.count_if(_is_training()).alias("train_rows"), F.count_if(
        ~_is_training()
    ).alias("test_rows")
    categories = preprocessing.vocabulary(
        _read_snapshot_traits(spark, data_dir, *TEXT_TRAITS), TEXT_TRAITS, *counts
    )
    return categories.select("feature", "code", "category", "train_rows", "test_rows")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features in both snapshots with the exact training median."""
    traits = materialize(
        _read_snapshot_traits(spark, data_dir, *NUMERIC_TRAITS), "traits"
    )
    return preprocessing.impute_median(traits, NUMERIC_TRAITS, _is_training())


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the numeric features of both snapshots to z-scores using training set statistics."""
    traits = _read_snapshot_traits(spark, data_dir, *NUMERIC_TRAITS)
    scaled = preprocessing.standardize(traits, NUMERIC_TRAITS, _is_training())
    return scaled.withColumnsRenamed({name: f"{name}_z" for name in NUMERIC_TRAITS})


def parse_numeric_feature(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the manually entered discount as a number and add a status that flags missing or invalid values."""
    discounts = read_table(spark, data_dir, "customer_traits").select(
        *KEYS, F.col("discount_text").alias("discount")
    )
    with_status = discounts.distinct().withColumn(
        "status", preprocessing.numeric_parse_status(F.col("discount"))
    )
    return preprocessing.to_numeric(with_status, ["discount"], strict)


def _read_snapshot_traits(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    traits = read_table(spark, data_dir, "customer_traits")
    return (
        traits.filter(F.col("year_month").isin(TRAINING_MONTH, FORECAST_MONTH))
        .select(*KEYS, *columns)
        .distinct()
    )


def _is_training() -> Column:
    return F.col("year_month") == TRAINING_MONTH
