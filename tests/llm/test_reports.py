"""Test all reports and operators on edge-case and empty tables, and compare reports with their reference SQL."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from rookwork.llm import (
    credentials,
    doubling,
    importance,
    language,
    pii,
    quality,
    queries_sql,
    repeats,
)
from rookwork.llm.__main__ import reports
from rookwork.llm.corpus import read_documents
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    CONFLICTING_SCHEMA,
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    write_corpus,
    generate_text,
)
from tests.support import assert_same_rows, run_sql, to_sorted_tuples

RNG = random.Random(16)
ROWS = [
    *EDGE_CASE_ROWS,
    (1, generate_text(RNG, 80), "north", "web"),
    (2, generate_text(RNG, 200_000), "north"),
    (3, "a" * 200_000),
]


def run_reports(spark, data_dir):
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                reports(),
                pool.map(
                    lambda report: report(spark, data_dir).toArrow(), reports().values()
                ),
            )
        )


@pytest.mark.parametrize("name", ["benchmark_contamination", "line_dedup"])
def test_report_matches_reference_sql(spark, small_dir, name):
    assert_same_rows(
        reports()[name](spark, small_dir),
        run_sql(getattr(queries_sql, name.upper()), small_dir),
    )


def test_reports_include_all_edge_case_rows_with_conflicting_columns(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        add_conflicting_columns(ROWS),
        [(None, None), (1, "one id")],
        CONFLICTING_SCHEMA,
    )
    for name, result in run_reports(spark, data_dir).items():
        id_column = "vec_id" if name == "centroid_clusters" else "doc_id"
        ids = [
            (row[id_column],) for row in result.to_pylist() if row.get("start", 0) == 0
        ]
        assert to_sorted_tuples(ids) == to_sorted_tuples(row[:1] for row in ROWS), name


def test_reports_are_empty_for_empty_corpus(spark, tmp_path):
    results = run_reports(spark, write_corpus(tmp_path, []))
    assert {name: len(result) for name, result in results.items()} == dict.fromkeys(
        reports(), 0
    )


@pytest.mark.parametrize(
    ("operator", "replaced"),
    [
        (quality.filter_documents, []),
        (repeats.remove_repeats, []),
        (doubling.remove_repeated_passages, []),
        (lambda docs: importance.resample(docs, docs, percent=50, min_words=0), []),
        (credentials.redact_secrets, []),
        (pii.redact_personal_data, []),
        (
            lambda docs: language.identify_language(docs, language.fit_filters(docs)),
            ["score"],
        ),
    ],
)
def test_extra_columns_pass_through_unless_they_conflict_with_output_columns(
    spark, tmp_path, operator, replaced
):
    docs = read_documents(
        spark,
        write_corpus(
            tmp_path, add_conflicting_columns(ROWS[:-2]), schema=CONFLICTING_SCHEMA
        ),
    )
    result = operator(docs).toArrow()
    assert result.column_names[: len(docs.columns)] == docs.columns
    assert [
        name for name in CONFLICTING_COLUMNS if set(result[name].to_pylist()) != {name}
    ] == replaced
