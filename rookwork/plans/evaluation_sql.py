"""DuckDB SQL equivalents of the jobs in `plans.evaluation`."""

from __future__ import annotations

from rookwork.plans.shared_sql import parse_integer, number, numeric_lines, split_lines

_PREDICTION_ROWS = rf"""
    SELECT *, list_max(logits) AS top, list_position(logits, top) - 1 AS predicted,
        ln(list_sum([exp(logit - list_max(logits)) FOR logit IN logits])) AS log_mass
    FROM (
        SELECT file_id, line_no, {parse_integer("f[1]")} AS label, [{number("field")} FOR field IN f[2:]] AS logits
        FROM ({split_lines("logits")}) WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?\d+'))
    WHERE list_count(logits) = len(logits)"""

TOP_CLASS = f"""
    SELECT file_id, line_no, predicted, exp(-log_mass) AS probability,
        [logit - top - log_mass FOR logit IN logits] AS log_probs
    FROM ({_PREDICTION_ROWS})"""

CLASSIFICATION_METRICS = f"""
    SELECT file_id, count(*) AS n_rows, avg((predicted = label)::INTEGER) AS accuracy,
        avg(top - logits[label + 1] + log_mass) AS mean_nll
    FROM ({_PREDICTION_ROWS}) WHERE label BETWEEN 0 AND len(logits) - 1 GROUP BY file_id"""

REGRESSION_METRICS = f"""
    SELECT file_id, count(*) AS n_rows, avg((label - prediction) ^ 2) AS mse, sqrt(mse) AS rmse,
        CASE WHEN count(DISTINCT label) > 1 THEN 1 - mse / var_pop(label) END AS r2,
        avg((abs(label - prediction) < 1e-5)::INTEGER) AS hit_share
    FROM ({numeric_lines("forecasts", ["label", "prediction"])}) GROUP BY file_id"""

LEARNING_CURVE = f"""
    SELECT file_id, epoch, subset, count(*) AS n_batches, sum(size)::BIGINT AS n_rows,
        sum(size * loss) / sum(size) AS loss, sum(size * accuracy) / sum(size) AS accuracy,
        epoch = 1 OR epoch % 5 = 0 AS plotted
    FROM (
        SELECT file_id, {parse_integer("f[1]")} AS epoch, f[2] AS subset, {parse_integer("f[3]")} AS size,
            {number("f[4]")} AS loss, {number("f[5]")} AS accuracy
        FROM ({split_lines("batches")}) WHERE len(f) = 5)
    WHERE epoch > 0 AND size > 0 AND subset IN ('train', 'dev') AND loss IS NOT NULL AND accuracy IS NOT NULL
    GROUP BY file_id, epoch, subset"""

ELITE_STATS = f"""
    SELECT file_id, n_trials, count(*)::INTEGER AS n_elite, min(score) AS min_score, avg(parameter) AS mean,
        var_pop(parameter) AS variance
    FROM (
        SELECT *, count(*) OVER (PARTITION BY file_id) AS n_trials
        FROM ({numeric_lines("trials", ["parameter", "score"])})
        QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY score DESC, line_no) <= 10)
    GROUP BY file_id, n_trials"""
