"""Declared schemas and readers for the source Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendcast.functions.names import quoted, require_columns

Schema = Mapping[str, str]

ORDER_LOG_SCHEMA: Schema = {
    "row_seq": "bigint",
    "order_id": "string",
    "product_id": "string",
    "quantity": "bigint",
    "order_date": "timestamp_ntz",
    "price": "decimal(18,4)",
    "customer_id": "bigint",
    "total": "decimal(18,4)",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "order_lines": {**ORDER_LOG_SCHEMA, "loaded_at": "timestamp_ntz"},
    "order_csv": {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
    "score_template": {"row_no": "bigint", "customer_id": "bigint"},
    "spend_outcomes": {"customer_id": "bigint", "label": "int"},
    "submissions": {
        "run_id": "bigint",
        "customer_id": "bigint",
        "probability": "double",
    },
    "fold_scores": {
        "run_id": "bigint",
        "fold": "int",
        "year_month": "string",
        "customer_id": "bigint",
        "probability": "double",
    },
    "customer_traits": {
        "customer_id": "bigint",
        "year_month": "string",
        "segment": "string",
        "postcode": "string",
        "credit_limit": "double",
        "open_rate": "double",
        "tax_rate": "double",
        "discount_text": "string",
    },
    "model_runs": {
        "run_id": "bigint",
        "folds": "int",
        "blend_weight": "double",
        "params": "array<struct<name: string, setting: string>>",
    },
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderdate": "timestamp_ntz",
    },
    "lineitem": {
        "l_orderkey": "bigint",
        "l_extendedprice": "double",
        "l_returnflag": "string",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema mapping to a Spark DDL string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def read_parquet(
    spark: SparkSession, path: str, schema: Schema, keep_extra_columns: bool = False
) -> DataFrame:
    """Read the declared columns, or all columns in their stored order if `keep_extra_columns` is set.

    Raises an error if a declared column is missing, since Spark would otherwise fill it with nulls.
    """
    file_schema, read_schema = spark.read.parquet(path).schema, StructType.fromDDL(
        to_ddl(schema)
    )
    require_columns(file_schema.names, schema, path)
    if keep_extra_columns:
        read_schema = StructType(
            [
                read_schema[field.name] if field.name in schema else field
                for field in file_schema
            ]
        )
    return (
        spark.read.schema(read_schema)
        .parquet(path)
        .select(*map(quoted, read_schema.names))
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a data folder with the table's declared schema."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a metrics report, via Arrow so that reading it needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
