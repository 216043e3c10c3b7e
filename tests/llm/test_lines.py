"""Tests for line deduplication against a brute-force reference that tracks every run of lines."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import xxhash64

from rookwork.llm import lines
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, get_final_plan


def reference_clean_lines(rows, min_lines, min_bytes):
    seen = set()
    for doc_id, text in rows:
        doc_lines, deleted_indices = text.split("\n"), set()
        nonblank_indices = [
            index for index, line in enumerate(doc_lines) if line.strip()
        ]
        for start, end in combinations(range(len(nonblank_indices) + 1), 2):
            run = tuple(doc_lines[index] for index in nonblank_indices[start:end])
            if run in seen and (
                len(run) >= min_lines or len("".join(run).encode()) >= min_bytes
            ):
                deleted_indices.update(
                    range(nonblank_indices[start], nonblank_indices[end - 1] + 1)
                )
            seen.add(run)
        yield doc_id, "\n".join(
            line for index, line in enumerate(doc_lines) if index not in deleted_indices
        )


@pytest.mark.parametrize(("min_lines", "min_bytes"), [(1, 200), (3, 5), (5, 7)])
def test_winnowing_finds_all_repeated_runs(spark, min_lines, min_bytes):
    rng = random.Random(min_lines)
    rows = [
        (i, "\n".join(rng.choices([*"abcé😀", "whole", "", " "], k=rng.randint(0, 30))))
        for i in range(60)
    ]
    cleaned_df = lines.drop_repeated_lines(
        documents(spark, rows), min_lines=min_lines, min_bytes=min_bytes
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        reference_clean_lines(rows, min_lines, min_bytes),
    )
    assert not re.search("Python|Arrow", get_final_plan(cleaned_df))


def test_keeps_first_occurrence_and_preserves_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(40_000)))
    original_rows = [
        (1, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (2, "a\nb\nx"),
        (3, long_text),
        (0, "é" * 100 + "\n" + "z" * 199),
    ]
    later_rows = [
        (4, "top\nb\n\nc\nd\nend"),
        (5, "a\nb\nc\nd"),
        (6, long_text + "\nnew"),
        (7, "z" * 199 + "\n" + "é" * 100),
    ]
    cleaned_df = lines.drop_repeated_lines(
        documents(spark, later_rows + EDGE_CASE_ROWS + original_rows)
    ).select("doc_id", "text")
    assert_same_rows(
        cleaned_df,
        [
            *EDGE_CASE_ROWS,
            *original_rows,
            (4, "top\nend"),
            (5, ""),
            (6, "new"),
            (7, "z" * 199),
        ],
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(lines, "_line_hash", lambda line: xxhash64(line) % 2)
    rows = [
        (i, "\n".join([letter * 200, "a", "b"])) for i, letter in enumerate("uvwxyzuz")
    ]
    cleaned_df = lines.drop_repeated_lines(documents(spark, rows))
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        reference_clean_lines(rows, lines.MIN_LINES, lines.MIN_BYTES),
    )
