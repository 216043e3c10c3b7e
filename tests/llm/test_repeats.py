"""Tests for substring deduplication against a brute-force count of every byte window."""

import hashlib
import random
from collections import Counter
from itertools import compress, groupby

import pytest

from rookwork.llm import queries, repeats
from tests.llm.corpora import EDGE_CASE_ROWS, documents, write_corpus, generate_text
from tests.support import assert_same_rows


def reference_remove_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = [True] * len(text)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                keep_mask[start : start + length] = [False] * length
        removed_runs = [
            list(run)
            for is_kept, run in groupby(range(len(text)), keep_mask.__getitem__)
            if not is_kept
        ]
        yield doc_id, bytes(compress(text, keep_mask)), [
            (run[0], run[-1] + 1) for run in removed_runs
        ]


def check(spark, rows, length, **options):
    cleaned_df = repeats.remove_repeats(
        documents(spark, rows), length=length, **options
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "kept_bytes", "removed_spans").collect(),
        reference_remove_repeats(rows, length),
    )


def test_remove_repeats_matches_reference(spark):
    rng = random.Random(11)
    passage = generate_text(rng, 150, "east")
    at_threshold = rng.randbytes(200).hex()
    below_threshold = rng.randbytes(200).hex()[1:]
    rows = EDGE_CASE_ROWS + [
        (
            i,
            generate_text(rng, 90)
            + passage[rng.randint(0, 700) :]
            + generate_text(rng, 40),
        )
        for i in range(25)
    ]
    rows += [
        (30, f"<{at_threshold}>"),
        (31, at_threshold),
        (32, f"<{below_threshold}>"),
        (33, f"[{below_threshold}]"),
        (34, "a" * 401),
        (35, "b" * 400),
    ]
    rows += [
        (36, "xyz" * 2000),
        (37, generate_text(rng, 100) * 2),
        *[(38, generate_text(rng, 100))] * 2,
        (None, passage),
    ]
    rows += [(39, "é" + at_threshold[::-1]), (40, "©" + at_threshold[::-1])]
    rows += [(41, generate_text(rng, 10_500) + passage * 2 + generate_text(rng, 2000))]
    check(spark, rows, 400)


@pytest.mark.parametrize(("length", "max_anchor_bytes"), [(64, 150), (5, 1 << 20)])
def test_splitting_skewed_anchors_finds_all_repeats(spark, length, max_anchor_bytes):
    rng = random.Random(12)
    shared_text = generate_text(rng, 30)[:58]
    rows = [
        (
            i,
            "".join(rng.choices("ab", k=70))
            + shared_text
            + "".join(rng.choices("abcdefgh", k=70)),
        )
        for i in range(80)
    ]
    check(spark, rows, length, max_anchor_bytes=max_anchor_bytes)


def test_duplicates_of_a_frequent_passage_are_not_split_individually(
    spark, monkeypatch
):
    join_row_counts = []
    dataframe_cls = type(spark.range(0))
    original_join = dataframe_cls.join

    def join_spy(df, other, on=None, how=None):
        joined_df = original_join(df, other, on, how)
        if isinstance(on, str) and on == "digest":
            join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(dataframe_cls, "join", join_spy)
    passage = random.Random(13).randbytes(100).hex()
    check(spark, [(i, f"{i:03}{passage}") for i in range(200)], 64, max_anchor_bytes=1)
    # Splitting every duplicate into its 140 windows would produce one joined row per window.
    assert 200 <= sum(join_row_counts) <= 200 * 140 // 5


def test_report_matches_reference_and_second_pass_removes_passages_of_fifty_short_words(
    spark, tmp_path
):
    rng = random.Random(29)
    long_passage = generate_text(rng, 100, "south")
    short_passage = " ".join(f"{number:04}" for number in range(51))
    rows = EDGE_CASE_ROWS + [
        (i, f"{generate_text(rng, 80)} {i}{passage}{i} end")
        for i, passage in enumerate([long_passage, short_passage, ""] * 2)
    ]
    first_pass = list(reference_remove_repeats(rows, 400))
    second_pass = reference_remove_repeats(
        [(doc_id, kept_bytes.decode()) for doc_id, kept_bytes, _ in first_pass], 200
    )
    expected = []
    for (doc_id, text), (_, kept_bytes, removed_spans), (_, final_bytes, _) in zip(
        rows, first_pass, second_pass
    ):
        n_bytes = len((text or "").encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        second_pass_fields = (
            final_bytes.decode(),
            len(kept_bytes) - len(final_bytes),
            doc_id in (0, 1, 3, 4),
        )
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(removed_spans),
                digest,
                *second_pass_fields,
            )
        )
    assert_same_rows(
        queries.substring_dedup(spark, write_corpus(tmp_path, rows)), expected
    )
