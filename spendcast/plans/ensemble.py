"""Ensemble job: compute a weighted blend of stored predictions and populate the score template."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators.ensembles import weighted_blend
from spendcast.operators.scores import deduplicate_scores, fill_template
from spendcast.sources.csv_files import read_csv, write_csv
from spendcast.sources.inputs import read_template
from spendcast.sources.tables import TABLE_SCHEMAS, to_ddl, create_small_table

_PREDICTION_SCHEMA = {"customer_id": "bigint", "probability": "double"}


def write_ensemble(
    scores: DataFrame,
    weights: DataFrame,
    template: DataFrame,
    output_dir: str,
    count_members: bool = False,
) -> DataFrame:
    """Fill the template with the runs' `weighted_blend`, write it to `<output_dir>/submission` and read it back.

    Predictions are deduplicated, and values outside [0, 1] are ignored. `count_members` adds a `members_used` column.
    """
    blend = weighted_blend(deduplicate_scores(scores), weights)
    if count_members:
        submission = fill_template(template, blend).fillna(0, ["members_used"])
    else:
        submission = fill_template(template, blend.drop("members_used"))
    return write_csv(submission, output_dir, "submission", ["row_no"])


def blend_files(
    spark: SparkSession,
    weights: Mapping[str, float | None],
    template_path: str,
    output_dir: str,
) -> DataFrame:
    """Run `write_ensemble` on CSV files with headers. `weights` maps each run's file or directory to its weight."""
    runs = (
        read_csv(spark, path, _PREDICTION_SCHEMA).withColumn("run_id", F.lit(run_id))
        for run_id, path in enumerate(weights)
    )
    scores = reduce(
        DataFrame.unionByName,
        runs,
        create_small_table(spark, [], to_ddl(TABLE_SCHEMAS["submissions"])),
    )
    weights_df = create_small_table(
        spark, enumerate(weights.values()), "run_id bigint, blend_weight double"
    )
    return write_ensemble(
        scores, weights_df, read_template(spark, template_path), output_dir
    )
