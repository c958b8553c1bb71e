"""Feature preprocessing: label encoding, imputation, standardization and numeric parsing.

The operators take training and test rows in a single DataFrame. Those that are fitted on the training rows
only take a predicate that selects them. Null, NaN and infinite values are all treated as missing.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spendcast.functions.names import require_columns
from spendcast.functions.numbers import finite_or_null, parse_number
from spendcast.operators.lookups import salted_join
from spendcast.operators.profiles import profile
from spendcast.operators.sequences import with_row_number
from spendcast.sources.workspace import materialize

log = logging.getLogger(__name__)

# Range-partition categories on a prefix of this length to limit the byte size of the sample used to pick boundaries.
CUT_CHARS = 128


class PreprocessResult(NamedTuple):
    """The rows with all-numeric features, and the names of the features that were originally strings."""

    rows: DataFrame
    text_columns: list[str]


def text_columns(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the names of the string-typed features."""
    require_columns(df.columns, features, "the feature table")
    return [
        name for name in features if isinstance(df.schema[name].dataType, StringType)
    ]


def vocabulary(df: DataFrame, columns: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Assign a 0-based `code` to each distinct `category` of each `feature`, in code point order with nulls last.

    `agg_exprs` are additional aggregates to compute per category. The vocabulary stays distributed, since
    it may grow with the data.
    """
    entries = (
        F.struct(F.lit(name).alias("feature"), F.col(name).alias("category"))
        for name in columns
    )
    unpivoted_df = df.select("*", F.inline(F.array(*entries)))
    vocab_df = unpivoted_df.groupBy("feature", "category").agg(
        F.col("category").isNull().alias("_is_null"), *agg_exprs
    )
    vocab_df = materialize(vocab_df, "categories").withColumn(
        "_opening", F.left("category", F.lit(CUT_CHARS))
    )
    range_cols = ["_is_null", "_opening"]
    ranked_df = with_row_number(
        vocab_df, "code", [*range_cols, "category"], ("feature",), range_cols
    )
    return ranked_df.withColumn("code", F.col("code") - 1).drop(*range_cols)


def label_encode(
    df: DataFrame, columns: Sequence[str], vocab_df: DataFrame | None = None
) -> DataFrame:
    """Label-encode string columns using `vocab_df`, or a `vocabulary` built from `df` if none is given.

    Categories missing from `vocab_df` are encoded as -1.
    """
    if not columns:
        return df
    if vocab_df is None:
        vocab_df = materialize(vocabulary(df, columns), "vocabulary")
    # Wrap each join key in an array to make the join null-safe.
    encoded_df = df.withColumns({name: F.array(name) for name in columns})
    for name in columns:
        lookup_df = (
            vocab_df.filter(F.col("feature") == name)
            .select(F.array("category"), "code")
            .toDF(name, "_code")
        )
        encoded_df = salted_join(encoded_df, lookup_df, [name], "left")
        encoded_df = encoded_df.withColumn(name, F.coalesce("_code", F.lit(-1))).drop(
            "_code"
        )
    return encoded_df.select(*df.columns)


def impute_constant(
    df: DataFrame, columns: Sequence[str], value: float = 0.0
) -> DataFrame:
    """Fill the missing values of numeric columns with a constant."""
    return df.withColumns(
        {name: F.coalesce(_to_finite_double(name), F.lit(value)) for name in columns}
    )


def preprocess(
    df: DataFrame, features: Sequence[str], impute: bool = True
) -> PreprocessResult:
    """Label-encode the string features and, if `impute` is set, fill missing values in the others with 0."""
    string_cols = text_columns(df, features)
    log.info("text features: %s", string_cols)
    result_df = label_encode(df, string_cols)
    if impute:
        result_df = impute_constant(
            result_df, [name for name in features if name not in string_cols]
        )
    return PreprocessResult(result_df, string_cols)


def impute_median(
    df: DataFrame, columns: Sequence[str], is_training: Column
) -> DataFrame:
    """Fill missing values with the exact median of the training rows; they stay null if there is no median."""
    train_df = df.filter(is_training).select(
        F.lit(0).alias("_all"),
        *(_to_finite_double(name).alias(name) for name in columns),
    )
    medians = profile(train_df, ["_all"], dict.fromkeys(columns, ("median",))).first()

    def get_fill_value(name: str) -> Column:
        return F.lit(medians[f"{name}_median"] if medians else None).cast("double")

    return df.withColumns(
        {
            name: F.coalesce(_to_finite_double(name), get_fill_value(name))
            for name in columns
        }
    )


def standardize(
    df: DataFrame, columns: Sequence[str], is_training: Column
) -> DataFrame:
    """Convert values to z-scores using the mean and population standard deviation of the training rows.

    A column that is constant in the training rows is centred but not scaled. Missing values become null.
    """
    agg_fns = {"mean": F.avg, "deviation": F.stddev_pop, "low": F.min, "high": F.max}
    agg_exprs = (
        F.struct(
            *(fn(_to_finite_double(name)).alias(stat) for stat, fn in agg_fns.items())
        )
        for name in columns
    )
    train_stats = df.filter(is_training).agg(*agg_exprs).first()

    def z_score(name: str, stats: Row) -> Column:
        centre, scale = (
            (stats.low, 1.0)
            if stats.low == stats.high
            else (stats.mean, stats.deviation)
        )
        return F.try_divide(
            _to_finite_double(name) - F.lit(centre).cast("double"), F.lit(scale)
        )

    return df.withColumns(
        {
            name: z_score(name, stats)
            for name, stats in zip(columns, train_stats, strict=True)
        }
    )


def numeric_parse_status(text: Column) -> Column:
    """Return 'missing' for a null or blank string, 'ok' for a finite number, and 'bad' for anything else."""
    is_blank = F.coalesce(F.trim(text), F.lit("")) == ""
    return (
        F.when(is_blank, "missing")
        .when(parse_number(text).isNotNull(), "ok")
        .otherwise("bad")
    )


def to_numeric(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse string columns as doubles. Invalid values become null, or fail the job in strict mode."""

    def parse_column(name: str) -> Column:
        text = F.col(name).cast("string")
        if not strict:
            return parse_number(text)
        parse_error = F.raise_error(F.concat(F.lit(f"{name} is not a number: "), text))
        return F.when(numeric_parse_status(text) == "bad", parse_error).otherwise(
            parse_number(text)
        )

    return df.withColumns({name: parse_column(name) for name in columns})


def _to_finite_double(column: str) -> Column:
    return finite_or_null(F.col(column).cast("double"))
