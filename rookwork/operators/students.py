"""Extract student and exam records from JSON lines and build reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from rookwork.functions.columns import aliased_columns
from rookwork.functions.text import to_integer, to_number
from rookwork.operators.ranking import with_global_row_number
from rookwork.operators.relational import flatten_record_arrays, filter_min_max_rows
from rookwork.sources.lines import LINE_KEY

EXAMS = ("Exam 1", "Exam 2", "Exam 3")

# Read GPA and Age as strings, because a numeric field would lose quoted values.
STUDENT_SCHEMA = "Name string, Major string, GPA string, Gender string, Age string"
EXAM_SCHEMA = ", ".join(
    f"`{exam}` array<struct<Name string, Score bigint>>" for exam in EXAMS
)


def student_records(parsed: DataFrame) -> DataFrame:
    """Return typed records from `parse_json_lines` with `STUDENT_SCHEMA`. An invalid value nulls only its own column."""
    fields = aliased_columns(
        name="record.Name",
        major="record.Major",
        gpa="record.GPA",
        gender="record.Gender",
        age="record.Age",
    )
    raw_students = parsed.where("record IS NOT NULL").select(*LINE_KEY, *fields)
    return raw_students.withColumns(
        {"gpa": to_number("gpa"), "age": to_integer("age", "bigint")}
    )


def exam_scores(parsed: DataFrame) -> DataFrame:
    """Return the distinct (exam, name, score) rows from `parse_json_lines` with `EXAM_SCHEMA`."""
    return (
        flatten_record_arrays(parsed.select("record.*"), EXAMS, "exam")
        .toDF("exam", "name", "score")
        .distinct()
    )


def distinct_majors(students: DataFrame) -> DataFrame:
    """Return the distinct majors without normalizing them. Missing majors produce one null row."""
    return students.select("major").distinct()


def of_gender(students: DataFrame, gender: str = "Male") -> DataFrame:
    """Return the full records of students whose gender matches `gender` exactly."""
    return students.where(col("gender") == gender)


def mean_age_by_gender(students: DataFrame) -> DataFrame:
    """Return the mean age per gender, numbered in ascending order, without the gender column."""
    means = students.groupBy("gender").agg(*aliased_columns(mean_age="avg(age)"))
    return with_global_row_number(means, ["mean_age", "gender"]).selectExpr(
        "int(position) AS position", "mean_age"
    )


def younger_than(students: DataFrame, age: int = 22) -> DataFrame:
    """Return the names of students younger than `age`, including duplicates."""
    return students.where(f"age < {age}").select("name")


def oldest_first(students: DataFrame) -> DataFrame:
    """Add a row number ordered by descending age, with nulls last."""
    return with_global_row_number(students, [desc("age"), *LINE_KEY])


def mean_score_by_exam(scores: DataFrame) -> DataFrame:
    """Return the mean score per exam, numbered by exam. The collected array is bounded by the size of `EXAMS`."""
    means = scores.groupBy("exam").agg(*aliased_columns(mean_score="avg(score)"))
    sorted_means = means.agg(
        *aliased_columns(exams="sort_array(collect_list(struct(exam, mean_score)))")
    )
    return sorted_means.selectExpr("posexplode(exams)").selectExpr(
        "pos + 1 AS position", "col.*"
    )


def extreme_scores(scores: DataFrame) -> DataFrame:
    """Return all rows with the minimum or maximum score across all exams."""
    return filter_min_max_rows(scores, "score")


def best_first(scores: DataFrame) -> DataFrame:
    """Add a row number ordered by exam, then by descending score."""
    return with_global_row_number(scores, ["exam", desc("score"), "name"])
