"""DuckDB SQL equivalents of the `plans.preparation` jobs that do not use random sampling."""

from __future__ import annotations

from rookwork.plans.shared_sql import finite_or_null, number, split_lines
from rookwork.plans.students_sql import READ_STUDENT_RECORDS
from rookwork.sources.tables import CREDIT_FEATURES

_COLUMNS = (*CREDIT_FEATURES, "defaulted")

_VALUE_CASE_BRANCHES = " ".join(f"WHEN '{name}' THEN {name}" for name in _COLUMNS)
_UNPIVOTED_CELLS = f"""
    SELECT column_name, account_id, CASE column_name {_VALUE_CASE_BRANCHES} END AS v
    FROM unnest({list(_COLUMNS)}) AS names(column_name) LEFT JOIN credit_accounts ON true"""

COMPLETE_ACCOUNTS = f"FROM credit_accounts WHERE {' AND '.join(f'isfinite({name})' for name in CREDIT_FEATURES)}"

_SHEET_COLUMNS = ", ".join(
    f"{number(f'f[{index}]')} AS {name}" for index, name in enumerate(_COLUMNS, start=3)
)
_SCALED_COLUMNS = ", ".join(
    f"({name} - min({name}) OVER ()) / nullif(max({name}) OVER () - min({name}) OVER (), 0) AS {name}"
    for name in CREDIT_FEATURES
)

PREPARE_CREDIT_SHEETS = f"""
    SELECT {_SCALED_COLUMNS}, CASE defaulted WHEN 0 THEN 0 WHEN 1 THEN 1 END AS defaulted
    FROM (SELECT {_SHEET_COLUMNS} FROM ({split_lines("sheets")}) WHERE line_no > 2 AND len(f) = 15)"""

PROFILE_SONG_FEATURES = f"""
    WITH cells AS (
        SELECT position, {number("field")} AS v FROM (
            SELECT unnest(f) AS field, generate_subscripts(f, 1) - 1 AS position
            FROM ({split_lines("songs")}) WHERE len(f) = 13)
    ), judged AS (
        SELECT *, abs(v - avg(v) OVER place) > 3 * stddev_samp(v) OVER place AS outlier
        FROM cells WINDOW place AS (PARTITION BY position)
    )
    SELECT places.range::INTEGER AS position, count(judged.position) AS n_rows, n_rows - count(v) AS n_missing,
        min(v) AS min_value, max(v) AS max_value, avg(v) AS mean, stddev_samp(v) AS deviation,
        count(*) FILTER (outlier) AS n_outliers
    FROM range(13) places LEFT JOIN judged ON judged.position = places.range GROUP BY places.range"""

NULL_PROFILE = f"""
    SELECT coalesce(column_name, 'total') AS column_name, count(account_id) FILTER (v IS NULL OR isnan(v)) AS n_missing,
        100 * n_missing / nullif(count(account_id), 0) AS percent
    FROM ({_UNPIVOTED_CELLS}) GROUP BY ROLLUP (column_name)"""

OUTLIER_SHARE = f"""
    WITH cells AS (SELECT column_name, account_id, {finite_or_null("v")} AS v FROM ({_UNPIVOTED_CELLS})), bounds AS (
        SELECT column_name, avg(v) - 3 * stddev_samp(v) AS lower_bound, avg(v) + 3 * stddev_samp(v) AS upper_bound
        FROM cells GROUP BY ALL
    )
    SELECT column_name, lower_bound, upper_bound, count(*) FILTER (v < lower_bound OR v > upper_bound) AS n_outliers,
        (2000 * n_outliers + count(account_id)) // nullif(2 * count(account_id), 0) / 1000 AS share
    FROM cells JOIN bounds USING (column_name) GROUP BY column_name, lower_bound, upper_bound"""

CLASS_BALANCE = """
    SELECT defaulted, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS percent
    FROM credit_accounts GROUP BY defaulted"""

INDEX_LABELS = f"""
    SELECT file_id, line_no, major,
        CASE WHEN major IS NOT NULL THEN dense_rank() OVER (ORDER BY n DESC, major) - 1 END::INTEGER AS label_index
    FROM (SELECT *, count(major) OVER (PARTITION BY major) AS n FROM ({READ_STUDENT_RECORDS}))"""

_IS_CATEGORICAL = {
    name: f"((SELECT count(DISTINCT {name}) FROM used) <= 4)"
    for name in CREDIT_FEATURES
}
_INDEXED_COLUMNS = ", ".join(
    f"CASE WHEN {is_categorical} THEN dense_rank() OVER (ORDER BY {name} <> 0, {name}) - 1 ELSE {name} END"
    for name, is_categorical in _IS_CATEGORICAL.items()
)

INDEX_CATEGORICALS = f"""
    WITH used AS ({COMPLETE_ACCOUNTS})
    SELECT account_id, [{_INDEXED_COLUMNS}] AS features,
        {" + ".join(f"{is_categorical}::INTEGER" for is_categorical in _IS_CATEGORICAL.values())} AS n_categorical
    FROM used"""

NORMALIZE_PIXELS = """
    SELECT image_id, label, [((p / 255 - 0.5) / 0.5)::FLOAT FOR p IN pixels] AS pixels FROM images
    WHERE len(pixels) = 3072 AND len([p FOR p IN pixels IF p BETWEEN 0 AND 255]) = 3072"""
