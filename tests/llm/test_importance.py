"""Tests for importance resampling against a plain-Python count, score and sort reference."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from rookwork.llm import importance, queries
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    write_corpus,
    generate_text,
)
from tests.support import assert_same_rows, frame, read_landed_rows

WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def reference_ngram_buckets(text, lengths=(1, 2), n_buckets=10_000):
    words = WORD_PATTERN.findall((text or "").encode().lower())
    ngrams = [
        words[start : start + length]
        for length in lengths
        for start in range(len(words) - length + 1)
    ]
    return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]


def reference_report(rows, target_rows):
    source_counts, target_counts = (
        Counter(
            bucket for _, text in corpus for bucket in reference_ngram_buckets(text)
        )
        for corpus in (rows, target_rows)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored = []
    for doc_id, text in rows:
        doc_log_ratios = [
            log_ratios[bucket] for bucket in reference_ngram_buckets(text)
        ]
        weight = sum(doc_log_ratios) // max(len(doc_log_ratios), 1)
        id_hash = int(
            hashlib.sha256(
                f"7:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append([doc_id, len(doc_log_ratios), weight, weight + gumbel_noise])
    eligible = [
        row
        for row, (_, text) in zip(scored, rows)
        if len(reference_ngram_buckets(text, [1])) >= 20
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is not None, row[0] or 0))
    for rank, row in enumerate(eligible[: len(eligible) // 4], start=1):
        row.append(rank)
    return [(*row, None)[:5] for row in scored]


def test_report_matches_reference_on_sample_corpus(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_landed_rows(small_dir, "documents")
    ]
    target_rows = [
        (None, item["text"]) for item in read_landed_rows(small_dir, "benchmark")
    ]
    assert_same_rows(
        queries.importance_resampling(spark, small_dir),
        reference_report(rows, target_rows),
    )


@pytest.mark.parametrize(
    "items", [[], [(1, None), (2, generate_text(random.Random(23), 4000, "south"))]]
)
def test_report_matches_reference_on_edge_cases(spark, tmp_path, items):
    rng = random.Random(24)
    rows = EDGE_CASE_ROWS + [
        (i, generate_text(rng, 15 + i % 10, rng.choice(["north", "south"])))
        for i in range(40)
    ]
    rows += [(None, generate_text(rng, 50, "south"))] * 12 + [
        (50, generate_text(rng, 50_000)),
        (51, f"É_a {'Z' * 70_000} b"),
    ]
    report_df = queries.importance_resampling(
        spark, write_corpus(tmp_path, rows, items)
    )
    assert_same_rows(report_df, reference_report(rows, items))


def test_ngram_hashes_match_crc32_of_joined_words():
    texts = [
        "",
        "one",
        "Two, wörds",
        generate_text(random.Random(25), 200, "east"),
        "?",
    ]
    actual = importance.HashedNgramFeatures(4, 2**31).buckets(
        pa.array([text.encode() for text in texts])
    )
    for length, (buckets, counts) in zip(range(1, 5), actual, strict=True):
        expected = [reference_ngram_buckets(text, [length], 2**31) for text in texts]
        assert (buckets.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def test_bracket_is_narrow_and_widens_when_sketch_is_inaccurate(spark):
    scores_df = spark.range(100_000).selectExpr("id * 7919 % 100000 AS score")
    rank = 31_234
    narrow, widened = (
        importance.find_bracket(scores_df, rank, 100_000, accuracy)
        for accuracy in (10_000, 3)
    )
    assert narrow.n_within < 100 < widened.n_within
    for low, high, n_above, n_within in (narrow, widened):
        assert low <= 100_000 - rank <= high and (n_above, n_within) == (
            99_999 - high,
            high - low + 1,
        )


@pytest.mark.parametrize("percent", [0, 30, 100])
def test_breaks_ties_by_smallest_doc_id(spark, percent):
    key_expr = "struct(id AS doc_id, -id AS text_hash) AS key"
    tied_df = spark.range(50).selectExpr(key_expr, "id % 2 AS score", "20 AS n_words")
    sampled_df = (
        importance.draw(tied_df, percent)
        .where("rank IS NOT NULL")
        .select("rank", "key.doc_id")
    )
    assert_same_rows(
        sampled_df,
        enumerate([*range(1, 50, 2), *range(0, 50, 2)][: percent // 2], start=1),
    )


def test_resampling_favors_target_distribution(spark):
    rng = random.Random(26)
    languages = ["north", "south", "east"] * 100
    docs_df = documents(
        spark,
        [(i, generate_text(rng, 60, lang), lang) for i, lang in enumerate(languages)],
    )
    sampled_rows = importance.resample(
        docs_df,
        frame(spark, BENCHMARK_SCHEMA, [(1, generate_text(rng, 20_000, "south"))]),
    ).collect()
    assert (
        len(sampled_rows) == 75
        and sum(row.lang == "south" for row in sampled_rows) > 55
    )
