"""Tests for parsing JSON documents and delimited lines. The malformed inputs are synthetic."""

import json

import pytest

from rookwork.functions.documents import blank_to_null, parse_json_object
from rookwork.plans import (
    evaluation,
    evaluation_sql,
    preparation,
    preparation_sql,
    students,
)
from rookwork.sources import lines
from rookwork.sources.datasets import read_quarantine
from tests.support import (
    assert_same_rows,
    generate_corrupted_texts,
    file_lines,
    frame,
    land,
    run_sql,
)

SCHEMA = "n int, flag boolean, point struct<xy array<double>>"
VALID_JSON_CASES = {
    ' {"n": 1, "flag": true, "point": {"xy": [1, 2.5]}, "other": [{}]}\r': (
        1,
        True,
        ([1.0, 2.5],),
    ),
    "{}": (None, None, None),
    '{"n": 1, "n": 2}': (2, None, None),
    '{"flag": 1, "flag": 1, "n": 2}': (2, None, None),
    '{"n": "1", "flag": "true", "point": 5}': (None, None, None),
    '{"n": 3000000000, "flag": false}': (None, False, None),
    '{"n": 1.5, "point": [{"xy": [1]}]}': (None, None, None),
    '{"point": {"xy": [1, "2", null, true, [3], 4e0]}, "n": 7}': (
        7,
        None,
        ([1.0, None, None, None, None, 4.0],),
    ),
    '{"point": {"xy": ["NaN", 1]}}': (None, None, ([None, 1.0],)),
    '{"point": {"xy": {"x": 1}}}': (None, None, (None,)),
    '{"flaw": "mine", "bytes": 0, "n": 4}': (4, None, None),
}
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "5",
    '""',
    '"{}"',
    "[]",
    '[{"n": 1}]',
    "<html>",
    '{"n": 1',
    '{"n": 1,}',
    "{'n': 1}",
    '{"n": NaN}',
    '{"n": 01}',
    '{"n": 1} junk',
    '{"n": 1}{"n": 2}',
    '{"n": 1},{"n": 2}',
    '{"n": 1}]}',
    '{"other": [1, }, "n": 1}',
    '{"other": "a\tb"}',
    '{"n": 1}, null] junk',
    '{"n": 1}], "bytes": 8}',
]


def test_json_parsing_rejects_invalid_objects_and_nulls_only_mistyped_values(spark):
    texts_df = frame(
        spark,
        "text string",
        [(text,) for text in [*VALID_JSON_CASES, *INVALID_JSON_OBJECTS]],
    )
    assert dict(
        texts_df.select("text", parse_json_object("text", SCHEMA)).collect()
    ) == VALID_JSON_CASES | dict.fromkeys(INVALID_JSON_OBJECTS)


def test_corrupted_json_parsing_matches_standard_library(spark):
    def parse_with_stdlib(text):
        try:
            document = json.loads(text, parse_constant=int)
        except ValueError:
            return None
        n = document.get("n")
        return (
            (
                int(n)
                if type(n) in (int, float) and n % 1 == 0 and abs(n) < 2**31
                else None
            ),
        )

    valid_json = '{"point": {"xy": [1, -2.5e1]}, "other": [{"a": "b\\n"}, null], "flag": true, "n": 10}'
    texts = generate_corrupted_texts(
        valid_json, [*"{}[]\":,\\ -.e0'\t", "", "null", '"x"'], count=30_000
    )
    parsed_df = frame(spark, "text string", [(text,) for text in texts]).select(
        "text", parse_json_object("text", SCHEMA)
    )
    assert [
        (text, row)
        for text, row in parsed_df.collect()
        if (row and (row.n,)) != parse_with_stdlib(text)
    ] == []


def test_blank_to_null_nulls_numeric_zero_but_keeps_string_zero(spark):
    cases = {
        "0": None,
        "0.0": None,
        '""': None,
        '"NULL"': None,
        "null": None,
        '"0"': "0",
        "12": "12",
        '" a"': " a",
    }
    documents_df = frame(
        spark,
        "text string, document string",
        [(text, f'{{"v": {text}}}') for text in cases],
    )
    parsed_df = documents_df.withColumn(
        "parsed", parse_json_object("document", "v string")
    )
    assert (
        dict(
            parsed_df.select(
                "text", blank_to_null("parsed.v", "document", "$.v")
            ).collect()
        )
        == cases
    )


def test_numeric_rows_require_exact_field_count_and_finite_values(spark):
    raw_lines = [
        "x,y",
        " 1 ,\t-2.5e1\r",
        "+.5,5.",
        "1,2,3",
        "1,",
        "1d,2",
        "0x1p3,2",
        "NaN,1",
        "1e999,1",
        "1 2,3",
        "",
    ]
    raw_lines.append("\N{ARABIC-INDIC DIGIT ONE},2")
    parsed_df = lines.parse_numeric_rows(
        frame(spark, "file_lines", file_lines("any", raw_lines)), ["x", "y"]
    )
    assert_same_rows(
        parsed_df.select("line_no", "x", "y"), [(2, 1.0, -25.0), (3, 0.5, 5.0)]
    )


def test_series_points_are_parsed_from_last_two_fields(spark):
    raw_lines = ["1 2", " note\t3   4 \r", "5", "a5 6", "7 8 x", "", "1e999 2"]
    points_df = lines.parse_series_points(
        frame(spark, "file_lines", file_lines("any", raw_lines))
    )
    assert_same_rows(points_df.select("x", "y"), [(1.0, 2.0), (3.0, 4.0)])


def test_long_logits_line_is_parsed_without_truncation(spark):
    parsed_df = lines.parse_labelled_logits(
        frame(spark, "file_lines", file_lines("any", ["3" + ", 1.5" * 50_000]))
    )
    assert tuple(parsed_df.selectExpr("label", "size(logits)").first()) == (3, 50_000)


def test_student_records_parse_quoted_numbers_and_quarantine_malformed_lines_once(
    spark, tmp_path, location
):
    raw_lines = [
        '{"Name": " A\\u00e9", "GPA": "3.4", "Age": "21", "Gender": "male"}',
        '{"Major": "", "GPA": 3.4, "Age": 21.5}',
        '{"Name": null, "GPA": "Infinity", "Age": [21]}',
        '{"Name": "cut',
    ]
    data_dir = land(tmp_path, file_lines=file_lines("students", raw_lines))
    students.read_student_records(spark, data_dir, location.path)
    assert_same_rows(
        students.read_student_records(spark, data_dir, location.path).drop("file_id"),
        [
            (1, " Aé", None, 3.4, "male", 21),
            (2, None, "", 3.4, None, None),
            (3, None, None, None, None, None),
        ],
    )
    quarantined_df = read_quarantine(location, "students")
    assert_same_rows(quarantined_df.select("line_no", "reason"), [(4, "malformed")])


def test_exam_scores_are_deduplicated_and_tolerate_malformed_entries(spark, tmp_path):
    raw_lines = [
        '{"Exam 1": [{"Name": "A", "Score": 9}, {"Name": "A", "Score": 9}, {"Name": "B", "Score": "x"}], "Exam 2": []}',
        '{"Exam 1": [{"Name": "A", "Score": 9}, {}], "Exam 2": null, "Exam 3": 5, "Exam 4": [{"Name": "C"}]}',
        '{"Exam 1": [{"Name": "D", "Score": 1}], "Exam 2": [{"Na',
    ]
    scores_df = students.flatten_exam_scores(
        spark, land(tmp_path, file_lines=file_lines("exams", raw_lines))
    )
    assert_same_rows(
        scores_df, [("Exam 1", "A", 9), ("Exam 1", "B", None), ("Exam 1", None, None)]
    )


EDGE_CASE_FILES = [
    *file_lines(
        "logits",
        [
            "1,900,900",
            "0, 899.5 ,-900\r",
            "7,1,2",
            "-1,1,2",
            "99999999999,3,1",
            "1.0,1,2",
            "1,2",
        ],
    ),
    *file_lines(
        "forecasts",
        ["0.1,0.1"] * 3,
        ["1000000.1,1000000", "1000000.3,1000000.3"],
        ["junk"],
        first_id=2,
    ),
    *file_lines(
        "batches",
        [
            "1,train,9,1,0.5",
            " 1 , train ,1,2,1",
            "0,dev,1,1,1",
            "5,Dev,1,1,1",
            "5,dev,2,NaN,1",
        ],
    ),
    *file_lines("trials", [f"{n},1" for n in range(14)], ["3,0.5"], first_id=6),
    *file_lines(
        "songs", ["2000" + ",1" * 11 + ",n/a", "x" + ",1" * 11 + ",", "1,2"], first_id=8
    ),
    *file_lines(
        "sheets",
        [
            "9," * 14 + "9",
            "head",
            "1,1," + "5," * 12 + "1.0",
            "1,1,7,," + "5," * 10 + "2",
            "1",
        ],
    ),
]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (evaluation.top_class, evaluation_sql.TOP_CLASS),
        (evaluation.classification_metrics, evaluation_sql.CLASSIFICATION_METRICS),
        (evaluation.regression_metrics, evaluation_sql.REGRESSION_METRICS),
        (evaluation.learning_curve, evaluation_sql.LEARNING_CURVE),
        (evaluation.elite_stats, evaluation_sql.ELITE_STATS),
        (preparation.profile_song_features, preparation_sql.PROFILE_SONG_FEATURES),
        (preparation.prepare_credit_sheets, preparation_sql.PREPARE_CREDIT_SHEETS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_line_jobs_match_reference_sql_on_edge_cases(spark, tmp_path, job, sql):
    data_dir = land(tmp_path, file_lines=EDGE_CASE_FILES)
    expected = run_sql(sql, data_dir)
    assert len(expected)
    assert_same_rows(job(spark, data_dir), expected)
