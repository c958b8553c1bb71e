"""DuckDB reference SQL for the export queries."""

from spendcast.queries.shared_sql import baseline

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
_INTEGER_PATTERN = "'-?[0-9]{1,18}'"
_AMOUNT_PATTERN = r"'-?[0-9]{1,14}(\.[0-9]{1,4})?'"
_TIMESTAMP_FORMAT = "'%Y-%m-%d %H:%M:%S'"

VALIDATED_LINES = f"""(
    SELECT *, coalesce(raw_line, '') = '' OR starts_with(raw_line, 'order_id,') AS is_skipped,
           CASE WHEN is_skipped THEN NULL
                WHEN NOT regexp_full_match(raw_line || ',', '(?:{_FIELD_PATTERN}){{8}}') THEN 'shape'
                WHEN NOT regexp_full_match(fields[4], {_INTEGER_PATTERN}) THEN 'quantity'
                WHEN strftime(try_strptime(fields[5], {_TIMESTAMP_FORMAT}), {_TIMESTAMP_FORMAT}) IS DISTINCT FROM fields[5]
                  OR starts_with(fields[5], '0000') THEN 'order_date'
                WHEN NOT regexp_full_match(fields[6], {_AMOUNT_PATTERN}) THEN 'price'
                WHEN NOT regexp_full_match(fields[7], {_INTEGER_PATTERN}) THEN 'customer_id'
                WHEN NOT regexp_full_match(fields[8], {_AMOUNT_PATTERN}) THEN 'total'
           END AS reason
    FROM (SELECT *, [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
                     FOR field IN regexp_extract_all(raw_line || ',', '{_FIELD_PATTERN}', 1)] AS fields
          FROM order_csv)
)"""

INGEST_ORDER_CSV = f"""
SELECT line_id, file_name, fields[1] AS order_id, fields[2] AS product_id, fields[3] AS description,
       try_cast(fields[4] AS BIGINT) AS quantity, try_cast(fields[5] AS TIMESTAMP) AS order_date,
       try_cast(fields[6] AS DECIMAL(18,4)) AS price, try_cast(fields[7] AS BIGINT) AS customer_id,
       try_cast(fields[8] AS DECIMAL(18,4)) AS total
FROM {VALIDATED_LINES}
WHERE reason IS NULL AND NOT is_skipped
"""

ORDER_CSV_REJECTS = f"SELECT line_id, file_name, raw_line, reason FROM {VALIDATED_LINES} WHERE reason IS NOT NULL"

CSV_TO_BASELINE_SCORES = f"SELECT customer_id, previous_total, probability FROM {baseline(f'({INGEST_ORDER_CSV})')}"
