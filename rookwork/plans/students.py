"""Reporting jobs over the JSON Lines files in the 'students' and 'exams' folders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rookwork.operators import students
from rookwork.operators.relational import row_counts
from rookwork.session import run_concurrently
from rookwork.sources.datasets import quarantine, write_report
from rookwork.sources.lines import LINE_KEY, parse_json_lines, read_folder
from rookwork.sources.storage import Folder, materialize, resolve_output_folder

# Maps each input folder to its schema and the transform that turns its parsed lines into the view of the same name.
_INPUTS = {
    "students": (students.STUDENT_SCHEMA, students.student_records),
    "exams": (students.EXAM_SCHEMA, students.exam_scores),
}
_REPORTS = {
    "distinct_majors": ("students", students.distinct_majors),
    "male_students": ("students", students.of_gender),
    "mean_age_by_gender": ("students", students.mean_age_by_gender),
    "students_under_22": ("students", students.younger_than),
    "students_by_age": ("students", students.oldest_first),
    "mean_score_by_exam": ("exams", students.mean_score_by_exam),
    "extreme_exam_scores": ("exams", students.extreme_scores),
    "exam_scores_sorted": ("exams", students.best_first),
}


def student_exam_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse both inputs once, register the `students` and `exams` temp views, and write all eight reports."""
    location = resolve_output_folder(spark, output, "student-reports")

    def register_view(folder: str) -> None:
        _read_and_quarantine(location, data_dir, folder).createOrReplaceTempView(folder)

    def run_report(name: str) -> DataFrame:
        view_name, build_report = _REPORTS[name]
        return write_report(build_report(spark.table(view_name)), location, name)

    run_concurrently(spark, *(partial(register_view, folder) for folder in _INPUTS))
    report_dfs = run_concurrently(
        spark, *(partial(run_report, name) for name in _REPORTS)
    )
    return row_counts(dict(zip(_REPORTS, report_dfs)), "report", "n_rows")


def read_student_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse well-formed student records into typed columns and quarantine malformed lines."""
    return _read_and_quarantine(
        resolve_output_folder(spark, output, "students"), data_dir, "students"
    )


def flatten_exam_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all exam documents into deduplicated score rows, each tagged with its exam."""
    return _read_records(spark, data_dir, "exams")


def distinct_majors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct majors across all students."""
    return students.distinct_majors(_read_records(spark, data_dir, "students"))


def male_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full records of male students."""
    return students.of_gender(_read_records(spark, data_dir, "students"))


def mean_age_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean age per gender in ascending order."""
    return students.mean_age_by_gender(_read_records(spark, data_dir, "students"))


def students_under_22(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of students younger than 22."""
    return students.younger_than(_read_records(spark, data_dir, "students"))


def students_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all students sorted by age in descending order."""
    # A global sort scans its input twice (first to sample it), and materializing is cheaper than parsing again.
    return students.oldest_first(
        materialize(_read_records(spark, data_dir, "students"))
    )


def mean_score_by_exam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score per exam."""
    return students.mean_score_by_exam(_read_records(spark, data_dir, "exams"))


def extreme_exam_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with the minimum or maximum score across all exams, including ties."""
    return students.extreme_scores(materialize(_read_records(spark, data_dir, "exams")))


def exam_scores_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scores sorted by exam, then by score in descending order."""
    return students.best_first(_read_records(spark, data_dir, "exams"))


def _read_records(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    schema, transform = _INPUTS[folder]
    return transform(parse_json_lines(read_folder(spark, data_dir, folder), schema))


def _read_and_quarantine(location: Folder, data_dir: str, folder: str) -> DataFrame:
    """Like `_read_records`, but materialize the parsed records for reuse and quarantine malformed lines."""
    schema, transform = _INPUTS[folder]
    lines = parse_json_lines(read_folder(location.spark, data_dir, folder), schema)
    parsed_df = materialize(
        lines.selectExpr(*LINE_KEY, "record", "if(record IS NULL, line, NULL) AS line")
    )
    malformed_df = parsed_df.where("line IS NOT NULL").selectExpr(
        *LINE_KEY, "line", "'malformed' AS reason"
    )
    quarantine(malformed_df, location, folder, LINE_KEY)
    return transform(parsed_df)
