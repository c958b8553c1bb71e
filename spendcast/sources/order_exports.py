"""Parsing of raw CSV order exports: one strict RFC 4180 record per line, classified as skipped, good or bad."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.sources.csv_files import number_in_file_order
from spendcast.sources.tables import Schema

ORDER_RECORD_SCHEMA: Schema = {
    "order_id": "string",
    "product_id": "string",
    "description": "string",
    "quantity": "bigint",
    "order_date": "timestamp_ntz",
    "price": "decimal(18,4)",
    "customer_id": "bigint",
    "total": "decimal(18,4)",
}
HEADER_PREFIX = "order_id,"

# Required format for non-empty fields of each type. Spark's built-in parsers are much more permissive.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "decimal(18,4)": r"-?[0-9]{1,14}(?:\.[0-9]{1,4})?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}

# Matches a quoted field (with "" escapes) or an unquoted field. Possessive quantifiers ensure linear-time matching.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(ORDER_RECORD_SCHEMA) - 1}}}"
)


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of exports as `line_id`, `file_name` and `raw_line`, numbering the lines in file order."""
    lines = spark.read.text(folder).select(
        "_metadata.file_name", F.col("value").alias("raw_line")
    )
    return number_in_file_order(lines, "line_id")


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each `raw_line` into typed fields, adding a `status` and, for bad records, a rejection `reason`.

    Null, empty and header lines are 'skipped'. The reason for a 'bad' record is 'shape' (malformed quoting or a wrong
    field count), or else the name of its first invalid field. Whitespace is not trimmed; empty fields become null.
    """
    raw_line = F.col("raw_line")
    is_skipped = (
        raw_line.isNull() | (raw_line == "") | raw_line.startswith(HEADER_PREFIX)
    )
    # Split with a regex because Spark's CSV parser repairs malformed quoting and drops some control characters.
    fields = F.regexp_extract_all(
        F.concat(raw_line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    parsed = _with_pushdown_barrier(
        lines, {"_fields": F.when(_matches(raw_line, _RECORD_PATTERN), fields)}
    )
    text_columns = {
        f"_text_{name}": _unquote(F.get("_fields", i))
        for i, name in enumerate(ORDER_RECORD_SCHEMA)
    }
    typed_columns = {
        name: _parse_field(F.col(f"_text_{name}"), dtype)
        for name, dtype in ORDER_RECORD_SCHEMA.items()
    }
    parsed = _with_pushdown_barrier(parsed.withColumns(text_columns), typed_columns)

    reason = F.when(is_skipped, F.lit(None)).when(F.isnull("_fields"), "shape")
    for name in ORDER_RECORD_SCHEMA:
        reason = reason.when((F.col(f"_text_{name}") != "") & F.isnull(name), name)
    status = (
        F.when(is_skipped, "skipped").when(F.isnull("reason"), "good").otherwise("bad")
    )
    return parsed.select(
        *lines.columns, *ORDER_RECORD_SCHEMA, reason.alias("reason")
    ).withColumn("status", status)


def select_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return parsed.filter(F.col("status") == "good").drop("raw_line", "reason", "status")


def select_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the rejected records with their raw text and first validation error."""
    return parsed.filter(F.col("status") == "bad").drop(*ORDER_RECORD_SCHEMA, "status")


def _with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns through a generator so that predicate pushdown cannot duplicate their evaluation."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _unquote(field: Column) -> Column:
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _parse_field(text: Column, dtype: str) -> Column:
    if dtype == "string":
        return F.when(text != "", text)
    return F.when(_matches(text, TYPE_PATTERNS[dtype]), text.try_cast(dtype))
