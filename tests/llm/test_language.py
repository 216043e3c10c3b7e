"""Tests for language identification: agreement with exact n-gram sets and held-out accuracy."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from rookwork.llm import language, queries
from tests.llm.corpora import SYLLABLES, documents, generate_text
from tests.support import assert_same_rows, read_landed_rows

RNG = random.Random(10)
TRAINING_ROWS = [
    (0, generate_text(RNG, 300, lang), lang) for lang in SYLLABLES for _ in range(12)
]
TRAINING_ROWS += [
    (0, generate_text(RNG, 100, "south"), "north"),
    (0, generate_text(RNG, 100), None),
    (0, None, "east"),
]


@pytest.fixture(scope="module")
def filters(spark):
    return language.fit_filters(documents(spark, TRAINING_ROWS))


def test_predicts_language_of_held_out_documents(spark, small_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_landed_rows(small_dir, "documents")
    }
    predictions = queries.language_id(spark, small_dir).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )


def reference_ngrams(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    ngrams = (
        normalized[start : start + n]
        for n in language.ORDERS
        for start in range(len(normalized) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def test_scores_match_exact_ngram_sets(spark, filters):
    counts = {lang: Counter() for lang in SYLLABLES}
    for _, text, lang in TRAINING_ROWS:
        counts.get(lang, Counter()).update(reference_ngrams(text or ""))
    freqs = {
        lang: Counter(
            {ngram: n / lang_counts.total() for ngram, n in lang_counts.items()}
        )
        for lang, lang_counts in counts.items()
    }
    max_freqs = freqs["north"] | freqs["south"] | freqs["east"]
    profiles = {
        lang: {
            ngram for ngram in lang_freqs if 4 * lang_freqs[ngram] >= max_freqs[ngram]
        }
        for lang, lang_freqs in freqs.items()
    }

    rng, rows, expected = random.Random(19), [], []
    for doc_id in range(30):
        rows.append(
            (
                doc_id,
                " x1y ".join(
                    generate_text(rng, rng.randint(0, 30), lang) for lang in SYLLABLES
                ),
            )
        )
        scores = {
            lang: np.mean([ngram in profile for ngram in reference_ngrams(rows[-1][1])])
            for lang, profile in profiles.items()
        }
        expected.append(
            (doc_id, max(scores, key=scores.get), float(max(scores.values())))
        )
    predictions_df = language.identify_language(documents(spark, rows), filters).select(
        "doc_id", "lang_pred", "score"
    )
    assert_same_rows(predictions_df, expected, tolerance=1e-4)


@pytest.mark.parametrize("group_size", [1, 2])
def test_breaks_ties_by_most_training_text(spark, group_size):
    duplicates_df = documents(
        spark, [(1, "same words", "a"), (2, "same words", "b"), (3, "same words", "b")]
    )
    predictions_df = language.identify_language(
        duplicates_df, language.fit_filters(duplicates_df, group_size=group_size)
    )
    assert {row.lang_pred for row in predictions_df.collect()} == {"b"}


def test_predictions_are_independent_of_group_size(spark, filters):
    docs_df = documents(spark, TRAINING_ROWS)
    multi_group_df = language.identify_language(
        docs_df, language.fit_filters(docs_df, group_size=2)
    )
    assert_same_rows(multi_group_df, language.identify_language(docs_df, filters))


def test_prediction_uses_full_text_and_ignores_label_and_partitioning(spark, filters):
    expected_langs = {
        generate_text(RNG, 6, lang).upper(): lang for lang in SYLLABLES
    } | {None: "und", "": "und", "12 ?! 😀": "und"}
    expected_langs[
        generate_text(RNG, 30_000, "north") + generate_text(RNG, 40_000, "east")
    ] = "east"
    rows = [(1, text, "south") for text in expected_langs]
    multi_partition_df, single_partition_df = (
        language.identify_language(documents(spark, rows, n), filters) for n in (7, 1)
    )
    assert {
        row.text: row.lang_pred for row in multi_partition_df.collect()
    } == expected_langs
    assert_same_rows(multi_partition_df, single_partition_df)


def test_filters_out_unknown_and_unwanted_languages(spark, filters):
    docs_df = documents(
        spark,
        [
            (1, generate_text(RNG, 30)),
            (2, generate_text(RNG, 30, "east")),
            (3, "αβγ δεζ ηθι"),
            (4, None),
        ],
    )
    assert_same_rows(
        language.filter_languages(docs_df, filters).select("doc_id", "lang"),
        [(1, "north"), (2, "east")],
    )
    assert_same_rows(
        language.filter_languages(docs_df, filters, ["east"]).select("doc_id"), [(2,)]
    )


def test_scores_correct_for_false_positives_of_saturated_bloom_filter(spark, filters):
    saturated_index = filters.languages.index("east")
    noise = (np.random.default_rng(0).random(filters.slices.shape) < 0.9).astype(
        np.uint8
    ) << saturated_index
    rates = np.where(
        np.arange(3) == saturated_index, 0.9**3, filters.false_positive_rates
    )
    cjk_text = "".join(chr(0x4E00 + RNG.randrange(20_000)) for _ in range(6000))
    docs_df = documents(spark, [(1, generate_text(RNG, 1000) + cjk_text)])
    noisy_filters = filters._replace(slices=filters.slices | noise)
    assert (
        language.identify_language(docs_df, noisy_filters).first().lang_pred == "east"
    )
    assert (
        language.identify_language(
            docs_df, noisy_filters._replace(false_positive_rates=rates)
        )
        .first()
        .lang_pred
        == "north"
    )


def test_supports_languages_spanning_multiple_slices_and_groups(spark):
    rows = [
        (
            i,
            " ".join(chr(0x4E00 + 3 * i + RNG.randrange(3)) for _ in range(50)),
            f"l{i}",
        )
        for i in range(513)
    ]
    docs_df = documents(spark, rows)
    predictions_df = language.identify_language(docs_df, language.fit_filters(docs_df))
    assert all(row.lang == row.lang_pred for row in predictions_df.collect())


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [(1, "some text")])
    predictions_df = language.identify_language(docs_df, language.fit_filters(docs_df))
    assert_same_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])
