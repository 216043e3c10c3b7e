"""DuckDB SQL equivalents of the `plans.students` jobs."""

from __future__ import annotations

from rookwork.plans.shared_sql import parse_integer, json_object, number

READ_STUDENT_RECORDS = f"""
    SELECT file_id, line_no, doc ->> 'Name' AS name, doc ->> 'Major' AS major, {number("(doc ->> 'GPA')")} AS gpa,
        doc ->> 'Gender' AS gender, {parse_integer("(doc ->> 'Age')", "BIGINT")} AS age
    FROM (SELECT *, {json_object("line")} AS doc FROM file_lines WHERE folder = 'students') WHERE doc IS NOT NULL"""

FLATTEN_EXAM_SCORES = " UNION ".join(
    f"""
    SELECT '{exam}' AS exam, entry ->> 'Name' AS name, {parse_integer("(entry -> 'Score')::VARCHAR", "BIGINT")} AS score
    FROM (
        SELECT unnest(json_extract({json_object("line")}, '$."{exam}"[*]')) AS entry
        FROM file_lines WHERE folder = 'exams')"""
    for exam in ("Exam 1", "Exam 2", "Exam 3")
)

DISTINCT_MAJORS = f"SELECT DISTINCT major FROM ({READ_STUDENT_RECORDS})"

MALE_STUDENTS = f"SELECT * FROM ({READ_STUDENT_RECORDS}) WHERE gender = 'Male'"

MEAN_AGE_BY_GENDER = f"""
    SELECT row_number() OVER (ORDER BY avg(age) NULLS FIRST)::INTEGER AS position, avg(age) AS mean_age
    FROM ({READ_STUDENT_RECORDS}) GROUP BY gender"""

STUDENTS_UNDER_22 = f"SELECT name FROM ({READ_STUDENT_RECORDS}) WHERE age < 22"

STUDENTS_BY_AGE = f"""
    SELECT row_number() OVER (ORDER BY age DESC NULLS LAST, file_id, line_no) AS position, *
    FROM ({READ_STUDENT_RECORDS})"""

MEAN_SCORE_BY_EXAM = f"""
    SELECT row_number() OVER (ORDER BY exam)::INTEGER AS position, exam, avg(score) AS mean_score
    FROM ({FLATTEN_EXAM_SCORES}) GROUP BY exam"""

EXTREME_EXAM_SCORES = f"SELECT * FROM ({FLATTEN_EXAM_SCORES}) QUALIFY score IN (min(score) OVER (), max(score) OVER ())"

EXAM_SCORES_SORTED = f"""
    SELECT row_number() OVER (ORDER BY exam, score DESC NULLS LAST, name NULLS FIRST) AS position, *
    FROM ({FLATTEN_EXAM_SCORES})"""

STUDENT_EXAM_REPORT = f"""
    SELECT 'distinct_majors' AS report, count(*) AS n_rows FROM ({DISTINCT_MAJORS})
    UNION ALL SELECT 'male_students', count(*) FROM ({MALE_STUDENTS})
    UNION ALL SELECT 'mean_age_by_gender', count(*) FROM ({MEAN_AGE_BY_GENDER})
    UNION ALL SELECT 'students_under_22', count(*) FROM ({STUDENTS_UNDER_22})
    UNION ALL SELECT 'students_by_age', count(*) FROM ({STUDENTS_BY_AGE})
    UNION ALL SELECT 'mean_score_by_exam', count(*) FROM ({MEAN_SCORE_BY_EXAM})
    UNION ALL SELECT 'extreme_exam_scores', count(*) FROM ({EXTREME_EXAM_SCORES})
    UNION ALL SELECT 'exam_scores_sorted', count(*) FROM ({EXAM_SCORES_SORTED})"""
