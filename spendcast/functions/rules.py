"""Extension point for applying custom Python rules as Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def map_values(
    column: Column | str, rule: Callable[[Any], Any], result_type: DataType | str
) -> Column:
    """Apply a pure function to each value of a column. Nulls are preserved and never passed to `rule`.

    Values are processed in Arrow batches, and `rule` is called once per distinct value in each batch.
    """
    spark_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(spark_type)

    def apply_rule(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        results = pa.array(
            [rule(value) for value in encoded.dictionary.to_pylist()], arrow_type
        )
        return results.take(encoded.indices)

    return F.arrow_udf(apply_rule, spark_type)(column)
