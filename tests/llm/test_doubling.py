"""Tests for passage deduplication against a brute-force comparison of all word windows."""

import hashlib
import random
from collections import Counter
from itertools import islice

import numpy as np
import pytest

from rookwork.llm import doubling, queries, queries_sql
from tests.llm.corpora import EDGE_CASE_ROWS, documents, write_corpus, generate_text
from tests.support import assert_same_rows, run_sql


def reference_remove_repeats(rows, window):
    """Yield each row's ID, remaining words, removed word count and longest repeat length."""
    words = {row: (row[1] or "").encode().split() for row in rows}

    def get_ngrams(row, length):
        return [
            tuple(words[row][start : start + length])
            for start in range(len(words[row]) - length + 1)
        ]

    def sort_key(row, start):
        return row[0] is not None, row[0] or 0, start

    first_seen, longest, length = {}, dict.fromkeys(words, 0), window
    for row in words:
        for start, ngram in enumerate(get_ngrams(row, window)):
            first_seen[ngram] = min(
                first_seen.get(ngram, sort_key(row, start)), sort_key(row, start)
            )
    while length == window or length // 2 in longest.values():
        counts = Counter(ngram for row in words for ngram in get_ngrams(row, length))
        longest |= {
            row: length
            for row in words
            if any(counts[ngram] > 1 for ngram in get_ngrams(row, length))
        }
        length *= 2
    for row in rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(row, window))
            if first_seen[ngram] < sort_key(row, start)
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield row[0], [
            word
            for position, word in enumerate(words[row])
            if position not in removed_positions
        ], len(removed_positions), longest[row]


def test_report_matches_brute_force(spark, tmp_path):
    rng = random.Random(21)
    passage = generate_text(rng, 90, "east")
    full_window = generate_text(rng, 20, "south")
    below_window = generate_text(rng, 19, "south")
    rows = EDGE_CASE_ROWS + [
        (
            i,
            f"{generate_text(rng, 30)} {passage[rng.randint(0, 400) :]} {generate_text(rng, 9)}",
        )
        for i in range(25)
    ]
    rows += [
        (31, full_window),
        (30, f"x {full_window.replace(' ', chr(9) + chr(13))} y"),
        (32, f"a {below_window} b"),
        (33, below_window),
    ]
    rows += [
        (34, "la " * 20),
        (35, "lo " * 21),
        (36, full_window.upper()),
        *[(38, generate_text(rng, 40))] * 2,
        (None, passage),
    ]
    rows += [
        (39, generate_text(rng, 30_000) + " " + passage),
        (40, f"{below_window} z {below_window} z"),
        (-(2**63) + 1, passage[:300]),
    ]
    expected = [
        (
            doc_id,
            len(remaining_words) + n_removed,
            n_removed,
            hashlib.sha256(b" ".join(remaining_words)).hexdigest(),
            longest,
        )
        for doc_id, remaining_words, n_removed, longest in reference_remove_repeats(
            rows, 20
        )
    ]
    assert_same_rows(
        queries.passage_dedup(spark, write_corpus(tmp_path, rows)), expected
    )


@pytest.mark.parametrize(("window", "shard_bytes"), [(9, 150), (1, 1 << 20)])
def test_finds_overlapping_repeats_across_shards(spark, window, shard_bytes):
    rng = random.Random(22)
    rows = [
        (i // 2, " ".join(rng.choices("ab", k=rng.randint(0, 40)))) for i in range(60)
    ]
    deduplicated = doubling.remove_repeated_passages(
        documents(spark, rows), window=window, shard_bytes=shard_bytes
    )
    actual = [
        (
            row.doc_id,
            row.text.encode().split(),
            sum(end - start for start, end in row.removed_words),
            row.longest_repeat,
        )
        for row in deduplicated.collect()
    ]
    assert_same_rows(actual, reference_remove_repeats(rows, window))


def test_identical_segments_are_compared_once_and_skip_later_levels(spark, monkeypatch):
    def spy_repeated_runs(level, segments, original=doubling._Level.repeated_runs):
        segment_counts[level.length] = segments.count()
        return original(level, segments)

    segment_counts = {}
    passage = " ".join(f"w{n}" for n in range(700))
    monkeypatch.setattr(doubling._Level, "repeated_runs", spy_repeated_runs)
    docs = documents(spark, [(i, f"from{i} {passage} to{i}") for i in range(30)])
    deduplicated = doubling.remove_repeated_passages(docs).selectExpr(
        "doc_id", "size(removed_words)", "longest_repeat"
    )
    assert_same_rows(deduplicated, [(i, min(i, 1), 640) for i in range(30)])
    assert segment_counts == {5: 30, 10: 30, 20: 1}


@pytest.mark.parametrize("max_length", [float("inf"), 79])
def test_identical_segments_with_null_and_duplicate_ids_keep_all_first_occurrences(
    spark, max_length
):
    words = [f"w{n}" for n in range(200)]
    passage = " ".join(words[:160])
    excerpt = " ".join(words[30:115])
    other_passage = " ".join(words[160:])
    rows = [
        (None, f"a {passage}"),
        (None, f"b {passage}"),
        (None, f"c d {passage}"),
        (1, passage),
        (1, passage),
        (2, excerpt),
    ]
    rows += [
        (3, f"e {other_passage} f {other_passage}"),
        (3, f"g {other_passage}"),
        (4, None),
        (5, ""),
        (6, excerpt.replace(" ", "  ")),
    ]
    deduplicated = doubling.remove_repeated_passages(
        documents(spark, rows), max_length=max_length
    ).fillna({"text": ""})
    actual = [
        (
            row.doc_id,
            row.text.encode().split(),
            sum(end - start for start, end in row.removed_words),
            row.longest_repeat,
        )
        for row in deduplicated.collect()
    ]
    limit = 40 if max_length == 79 else 160
    assert_same_rows(
        actual,
        [
            (*row, min(longest, limit))
            for *row, longest in reference_remove_repeats(rows, 20)
        ],
    )


def test_preserves_whitespace_and_null_text_and_stops_at_max_length(spark):
    docs = documents(spark, [(1, "a b c d"), (2, "é\n\na  b c\td\nend "), (3, None)])
    deduplicated = doubling.remove_repeated_passages(
        docs, window=2, max_length=3
    ).select("text", "longest_repeat")
    assert_same_rows(deduplicated, [("a b c d", 2), ("é\n\n\nend ", 2), (None, 0)])


def test_check_value_resolves_tag_collisions():
    windows = {
        "tag": [5, 5, 5, 5],
        "check": [1, 2, 1, 3],
        "doc_id": [7, 1, 7, 1],
        "start": [9, 0, 4, 0],
    }
    groups = doubling._WindowGroups(
        {name: np.array(values) for name, values in windows.items()}
    )
    assert groups.verdicts().tolist() == [3, 0, 1, 0]


def test_window_lengths_double_and_include_requested_window():
    lengths = {
        window: list(islice(doubling.window_lengths(window), 5))
        for window in (3, 20, 50)
    }
    assert lengths == {
        3: [3, 6, 12, 24, 48],
        20: [5, 10, 20, 40, 80],
        50: [7, 13, 25, 50, 100],
    }


def test_report_matches_reference_sql(spark, small_dir):
    report = queries.passage_dedup(spark, small_dir).drop("longest_repeat")
    assert_same_rows(report, run_sql(queries_sql.PASSAGE_DEDUP, small_dir))
