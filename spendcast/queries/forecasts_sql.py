"""DuckDB reference SQL for the baseline forecast, the only one that needs no trained model."""

from spendcast.queries.shared_sql import baseline

BASELINE_SUBMISSION = f"""
SELECT row_no, customer_id, scores.probability FROM score_template LEFT JOIN {baseline()} scores USING (customer_id)
"""
