"""DuckDB reference SQL for the model run queries."""

from spendcast.queries.shared_sql import (
    CONFUSION_METRICS,
    HISTORY,
    LABELLED_SCORES,
    auc,
    labels,
    safe_divide,
)

_FOLD_FORECASTS = """(
    SELECT DISTINCT run_id, customer_id, fold, if(probability BETWEEN 0 AND 1, probability, NULL) AS usable
    FROM fold_scores WHERE year_month = '2011-12'
)"""

FOLD_AVERAGE = f"""
SELECT run_id, customer_id, count(usable) AS folds_used, avg(usable) AS probability FROM {_FOLD_FORECASTS} GROUP BY ALL
"""

FOLD_VOTE_SHARE = f"""
SELECT run_id, customer_id, count(usable) AS folds_used, count(*) FILTER (usable > 0.5) AS votes,
       votes / nullif(folds_used, 0) AS vote_share
FROM {_FOLD_FORECASTS}
GROUP BY run_id, customer_id
"""

SOFT_ENSEMBLE = """
SELECT row_no, customer_id, coalesce(members_used, 0) AS members_used, blend AS probability
FROM score_template
LEFT JOIN (SELECT customer_id, count(*) AS members_used, sum(blend_weight * probability) / sum(blend_weight) AS blend
           FROM (SELECT DISTINCT * FROM submissions WHERE probability BETWEEN 0 AND 1) JOIN model_runs USING (run_id)
           WHERE isfinite(blend_weight) AND blend_weight > 0
           GROUP BY customer_id) USING (customer_id)
"""

_SHARED_CUSTOMERS = f"""(
    SELECT a.run_id AS run_a, b.run_id AS run_b, a.label, a.probability AS score_a, b.probability AS score_b
    FROM {LABELLED_SCORES} a JOIN {LABELLED_SCORES} b ON a.customer_id = b.customer_id AND a.run_id < b.run_id
)"""

ENSEMBLE_COMPARISON = f"""
SELECT run_a, run_b, a.scored AS customers, a.auc AS auc_a, b.auc AS auc_b, blend.auc AS auc_blend,
       blend.auc - greatest(a.auc, b.auc) AS gain
FROM {auc(_SHARED_CUSTOMERS, "run_a, run_b", "score_a")} a
JOIN {auc(_SHARED_CUSTOMERS, "run_a, run_b", "score_b")} b USING (run_a, run_b)
JOIN {auc(_SHARED_CUSTOMERS, "run_a, run_b", "(score_a + score_b) / 2")} blend USING (run_a, run_b)
"""

SUBMISSION_MISMATCHES = """
SELECT run_id, customer_id,
       CASE WHEN present IS NULL THEN 'missing' WHEN expected IS NULL THEN 'unexpected' ELSE 'unusable' END AS problem
FROM (SELECT DISTINCT *, true AS present FROM submissions)
FULL JOIN (SELECT unnest((SELECT list(DISTINCT run_id) FROM submissions)) AS run_id, customer_id, true AS expected
           FROM (SELECT DISTINCT customer_id FROM score_template WHERE customer_id IS NOT NULL))
     USING (run_id, customer_id)
WHERE NOT coalesce(present AND expected AND probability BETWEEN 0 AND 1, false)
"""

POSITIONAL_ALIGNMENT = f"""
SELECT position_no, customer_id, row_no, template_customer_id,
       coalesce(customer_id = template_customer_id, false) AS aligned
FROM (SELECT row_number() OVER (ORDER BY customer_id) AS position_no, customer_id FROM {HISTORY} GROUP BY customer_id)
FULL JOIN (SELECT row_number() OVER (ORDER BY row_no) AS position_no, row_no, customer_id AS template_customer_id
           FROM score_template) USING (position_no)
"""

CLASSIFICATION_REPORT = f"""
SELECT * EXCLUDE (scored, positives)
FROM (SELECT run_id, {CONFUSION_METRICS} FROM {LABELLED_SCORES} GROUP BY run_id) JOIN {auc(LABELLED_SCORES, "run_id")} USING (run_id)
"""

THRESHOLD_CURVE = f"""
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold) = 1 AS is_best
FROM (SELECT run_id, threshold, tp, fp, {safe_divide("tp", "tp + fp")} AS "precision", {safe_divide("tp", "p")} AS recall,
             {safe_divide("fp", "n")} AS false_positive_rate, {safe_divide("2 * tp", "tp + fp + p")} AS f1
      FROM (SELECT DISTINCT run_id, probability AS threshold,
                   sum(label) OVER whole_run AS p, sum(1 - label) OVER whole_run AS n,
                   (p - sum(label) OVER up_to)::BIGINT AS tp, (n - sum(1 - label) OVER up_to)::BIGINT AS fp
            FROM {LABELLED_SCORES}
            WINDOW whole_run AS (PARTITION BY run_id), up_to AS (PARTITION BY run_id ORDER BY probability)))
"""

_SEGMENTED_SCORES = f"""(
    SELECT * FROM {LABELLED_SCORES}
    LEFT JOIN (SELECT DISTINCT customer_id, segment FROM customer_traits WHERE year_month = '2011-12')
         USING (customer_id)
)"""

SEGMENT_AUC = f"SELECT * FROM {auc(_SEGMENTED_SCORES, 'run_id, segment')}"

_HELD_OUT_SCORES = f"""(
    SELECT DISTINCT run_id, fold, customer_id, probability, label
    FROM fold_scores JOIN {labels("2011-11", "2011-11")} USING (customer_id, year_month)
    WHERE probability BETWEEN 0 AND 1
)"""

CV_REPORT = f"""
SELECT run_id, fold, folds.scored, folds.positives, folds.auc AS fold_auc,
       avg(folds.auc) OVER (PARTITION BY run_id) AS mean_auc, pooled.auc AS oof_auc
FROM {auc(_HELD_OUT_SCORES, "run_id, fold")} folds JOIN {auc(_HELD_OUT_SCORES, "run_id")} pooled USING (run_id)
"""

LOG_RUNS = f"""
SELECT run_id, 'param' AS kind, name, setting, NULL::DOUBLE AS metric
FROM (SELECT run_id, 0 AS place, 'folds' AS name, folds::VARCHAR AS setting FROM model_runs WHERE folds IS NOT NULL
      UNION ALL
      SELECT run_id, generate_subscripts(params, 1), unnest(params).name, unnest(params).setting FROM model_runs)
WHERE name IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY run_id, name)
UNION ALL
SELECT DISTINCT run_id, 'metric', unnest(['Mean AUC', 'OOF AUC']), NULL, unnest([mean_auc, oof_auc])
FROM ({CV_REPORT}) SEMI JOIN model_runs USING (run_id)
"""
