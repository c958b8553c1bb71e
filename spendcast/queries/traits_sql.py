"""DuckDB reference SQL for the trait queries."""

_NUMERIC_FEATURES = ("credit_limit", "open_rate", "tax_rate")

_TRAITS = f"""(
    SELECT DISTINCT customer_id, year_month, segment, postcode,
           {", ".join(f"if(isfinite({x}), {x}, NULL) AS {x}" for x in _NUMERIC_FEATURES)}
    FROM customer_traits WHERE year_month IN ('2011-11', '2011-12')
)"""


def _training_aggregate(aggregate: str) -> str:
    return f"(SELECT {aggregate} FROM {_TRAITS} WHERE year_month = '2011-11')"


def _z_score(x: str) -> str:
    return f"({x} - {_training_aggregate(f'favg({x})')}) / {_training_aggregate(f'if(min({x}) = max({x}), 1, stddev_pop({x}))')} AS {x}_z"


PREPROCESS_SNAPSHOTS = f"""
SELECT customer_id, year_month,
       dense_rank() OVER (ORDER BY segment NULLS LAST) - 1 AS segment_code,
       dense_rank() OVER (ORDER BY postcode NULLS LAST) - 1 AS postcode_code,
       {", ".join(f"coalesce({x}, 0) AS {x}" for x in _NUMERIC_FEATURES)}
FROM {_TRAITS}
"""

SHARED_VOCABULARY = f"""
SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY category NULLS LAST) - 1 AS code, category,
       count(*) FILTER (year_month = '2011-11') AS train_rows, count(*) FILTER (year_month = '2011-12') AS test_rows
FROM {_TRAITS} UNPIVOT INCLUDE NULLS (category FOR feature IN (segment, postcode))
GROUP BY feature, category
"""

IMPUTE_MEDIAN = f"""
SELECT customer_id, year_month, {", ".join(f"coalesce({x}, {_training_aggregate(f'median({x})')}) AS {x}" for x in _NUMERIC_FEATURES)}
FROM {_TRAITS}
"""

STANDARDIZE_FEATURES = f"SELECT customer_id, year_month, {', '.join(map(_z_score, _NUMERIC_FEATURES))} FROM {_TRAITS}"

PARSE_NUMERIC_FEATURE = r"""
SELECT customer_id, year_month, if(status = 'ok', try_cast(typed AS DOUBLE), NULL) AS discount, status
FROM (SELECT DISTINCT customer_id, year_month, trim(coalesce(discount_text, ''), ' ') AS typed,
             CASE WHEN typed = '' THEN 'missing'
                  WHEN regexp_full_match(typed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(try_cast(typed AS DOUBLE)) THEN 'ok'
                  ELSE 'bad'
             END AS status
      FROM customer_traits)
"""
