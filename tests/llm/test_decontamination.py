"""Tests for benchmark decontamination against a brute-force comparison of all document and item offsets."""

import random
import re
from os.path import commonprefix

import pytest

from rookwork.llm import decontamination
from tests.llm.corpora import BENCHMARK_SCHEMA, EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, get_final_plan, frame, to_sorted_tuples

RNG = random.Random(4)
ROWS = EDGE_CASE_ROWS + [
    (i, " ".join(RNG.choices(["a", "B,", "é", "c_d"], k=RNG.randint(0, 40))))
    for i in range(40)
]
ROWS += [(50, "a " * 30)]
BENCHMARK_ITEMS = [
    (i, "-".join(RNG.choices(["A", "b", "é", "c", "d"], k=RNG.randint(3, 12))))
    for i in range(14)
]
BENCHMARK_ITEMS += [
    (20, "a " * 9),
    (21, "TWO texts"),
    (21, "TWO texts"),
    (22, "..."),
    (23, None),
    (24, "id with"),
    (None, "one"),
]
BENCHMARK_ITEMS += [(25, "b " + "a " * 25)]


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_maximal_matches(doc_words, item_words):
    for doc_start in range(len(doc_words)):
        for item_start in range(len(item_words)):
            if not (
                doc_start
                and item_start
                and doc_words[doc_start - 1] == item_words[item_start - 1]
            ):
                yield doc_start, len(
                    commonprefix([doc_words[doc_start:], item_words[item_start:]])
                ), item_start


@pytest.mark.parametrize("sizes", [(30, 1 << 20), (50, 150), (1 << 20, 1 << 20)])
def test_matches_equal_brute_force_for_any_block_and_pass_size(spark, sizes):
    docs = documents(spark, ROWS)
    benchmark = frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    matches = decontamination.find_matches(docs, benchmark, 4, *sizes)
    expected, max_length_by_item = [], {}
    for doc_id, text in ROWS:
        spans = set()
        for item_id, item_text in BENCHMARK_ITEMS:
            for doc_start, length, item_start in find_maximal_matches(
                words(text), words(item_text)
            ):
                max_length_by_item[item_id] = max(
                    max_length_by_item.get(item_id, 0), length
                )
                if length >= min(4, len(words(item_text))):
                    spans.add((doc_start, doc_start + length, item_id, item_start))
        matched_positions = {
            position for start, end, *_ in spans for position in range(start, end)
        }
        item_ids = sorted({span[2] for span in spans} - {None})
        expected.append(
            (
                doc_id,
                len(words(text)),
                to_sorted_tuples(spans),
                len(matched_positions),
                item_ids,
                bool(spans),
            )
        )
    report = decontamination.add_contamination_stats(matches).collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            to_sorted_tuples(set(r.matches)),
            r.n_hit,
            r["items"],
            r.contaminated,
        )
        for r in report
    ]
    assert_same_rows(actual, expected)
    longest_matches = decontamination.find_longest_matches(
        docs, benchmark, *sizes
    ).collect()
    assert_same_rows(
        [(row.item_id, row.n_words) for row in longest_matches],
        max_length_by_item.items(),
    )
    for row in longest_matches:
        matched_words = words(dict(BENCHMARK_ITEMS)[row.item_id])[row.item_start :][
            : row.n_words
        ]
        assert matched_words in [
            words(text)[row.start :][: row.n_words]
            for doc_id, text in ROWS
            if doc_id == row.doc_id
        ]


def test_removes_documents_with_ten_word_overlap_but_not_nine(spark):
    item_words = [f"w{i}" for i in range(15)]
    rows = [
        (1, " ".join(item_words[2:12]).upper()),
        (2, " ".join(item_words[:9])),
        (3, " ".join(item_words[9:])),
        (4, None),
    ]
    benchmark = frame(
        spark, "item_id string, text string", [("q", ", ".join(item_words))]
    )
    clean_docs = decontamination.decontaminate(
        documents(spark, rows, partitions=1), benchmark
    )
    assert sorted(row.doc_id for row in clean_docs.collect()) == [2, 3, 4]


@pytest.mark.parametrize("n_passes", [1, 3])
def test_removes_documents_matching_any_block_and_single_pass_avoids_join(
    spark, n_passes
):
    unmatched_items = [(0, "no such words")] * 7
    benchmark = frame(
        spark,
        BENCHMARK_SCHEMA,
        [(1, "one id"), *unmatched_items, (2, "row twice"), (3, "without an id")],
    )
    sizes = {"block_bytes": 1, "pass_bytes": 12 // n_passes}
    clean_docs = decontamination.decontaminate(
        documents(spark, EDGE_CASE_ROWS), benchmark, **sizes
    )
    assert_same_rows(clean_docs.select("doc_id"), zip([9001, 9002, 9003, 9005, -7]))
    assert ("Join" in get_final_plan(clean_docs)) == (n_passes > 1)


def test_empty_benchmark_removes_nothing(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert_same_rows(
        decontamination.decontaminate(docs, frame(spark, BENCHMARK_SCHEMA, [])), docs
    )
