"""DuckDB SQL equivalents of the jobs in `plans.fitting` that have a closed-form solution."""

from __future__ import annotations

from rookwork.plans.preparation_sql import COMPLETE_ACCOUNTS
from rookwork.plans.shared_sql import number, numeric_lines
from rookwork.sources.tables import CREDIT_FEATURES

_FEATURE_VALUES = f"FROM ({COMPLETE_ACCOUNTS}) UNPIVOT (v FOR feature IN ({', '.join(CREDIT_FEATURES)}))"

FIT_GAUSSIAN_NB = f"""
    SELECT defaulted, feature, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS prior,
        avg(v) AS mean, stddev_pop(v) AS deviation
    FROM ({_FEATURE_VALUES}) WHERE defaulted IN (0, 1) GROUP BY defaulted, feature"""

SCORE_GAUSSIAN_NB = f"""
    WITH model AS (SELECT *, min(deviation) OVER (PARTITION BY feature) > 0 AS used FROM ({FIT_GAUSSIAN_NB})),
    scores AS (
        SELECT account_id, model.defaulted, ln(min(prior)) + sum(
            CASE WHEN used THEN -0.5 * ((v - mean) / deviation) ^ 2 - ln(deviation * sqrt(2 * pi())) ELSE 0 END
        ) AS score
        FROM ({_FEATURE_VALUES}) LEFT JOIN model USING (feature) GROUP BY ALL
    )
    SELECT account_id, max(score) FILTER (defaulted = 0) AS log_score_0,
        max(score) FILTER (defaulted = 1) AS log_score_1, first(defaulted ORDER BY score DESC, defaulted) AS predicted
    FROM scores GROUP BY account_id"""

# Solve by partialling out: the sine coefficient comes from regressing y on the residuals of sin(x) on cos(x).
FIT_HARMONIC = rf"""
    WITH points AS (
        SELECT file_id, {number("f[-2]")} AS x, {number("f[-1]")} AS y, cos(x) AS c, sin(x) AS s
        FROM (SELECT file_id, regexp_extract_all(line, '\S+') AS f FROM file_lines WHERE folder = 'waves')
        WHERE x IS NOT NULL AND y IS NOT NULL
    ), sines AS (
        SELECT file_id, CASE WHEN count(DISTINCT x) > 2 THEN regr_slope(y, rest) END AS b
        FROM (SELECT *, s - c * regr_slope(s, c) OVER (PARTITION BY file_id) AS rest FROM points) GROUP BY file_id
    ), fits AS (
        SELECT file_id, b, regr_slope(y - b * s, c) AS a, regr_intercept(y - b * s, c) AS level
        FROM points JOIN sines USING (file_id) GROUP BY ALL
    )
    SELECT file_id, count(*) AS n_points, round(a, 6) AS cos_coef, round(b, 6) AS sin_coef,
        round(level, 6) AS intercept, round(avg((a * c + b * s + level - y) ^ 2), 6) AS mse
    FROM points JOIN fits USING (file_id) GROUP BY file_id, a, b, level"""

# Starting from 0, the slope after k iterations is best * (1 - shrink^k), where `best` is the least-squares slope.
FIT_GRADIENT_DESCENT = f"""
    WITH points AS ({numeric_lines("sine", ["x", "y"])}), iterates AS (
        SELECT k, best * (1 - shrink ^ k) AS slope, abs(best * (1 - shrink) * shrink ^ (k - 1)) <= 1e-6 AS converged
        FROM (
            SELECT sum(x * y) / sum(x * x) AS best, 1 - 0.02 * avg(x * x) AS shrink, unnest(range(1, 10001)) AS k
            FROM points)
    )
    SELECT count(*) AS n_points, slope, avg((slope * x - y) ^ 2) AS loss, k::INTEGER AS iterations, converged
    FROM points, (FROM iterates WHERE converged OR k = 10000 ORDER BY k LIMIT 1) GROUP BY slope, k, converged"""
