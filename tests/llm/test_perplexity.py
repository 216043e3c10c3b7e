"""Tests for the class-based language model: agreement with reference counts and held-out perplexity."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rookwork.llm import exchange, perplexity, queries, tallies
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, read_landed_rows

RNG = random.Random(13)
ROLES = (
    ["The", "a", "one"],
    ["cat", "dog", "élk", "x" * 40],
    ["ran", "sat", "ate", "hid"],
)
TRAINING_ROWS = EDGE_CASE_ROWS + [
    (i, " ".join(RNG.choice(role) for role in ROLES * RNG.randint(1, 9)))
    for i in range(150)
]


def tokenize(text):
    return [*(text or "").encode().lower().split(), perplexity.END]


def get_word_classes(model, words):
    class_by_word = {
        bytes(word): word_class
        for word, word_class in model.vocabulary.select("word", "class").collect()
    }
    fallback_classes = model.unseen[perplexity.endings(pa.array(words))].tolist()
    return [
        class_by_word.get(word, fallback)
        for word, fallback in zip(words, fallback_classes)
    ]


def compute_move_gains(
    transitions, current_classes, predecessor_counts, successor_counts, self_loop_counts
):
    counts = np.column_stack(
        [
            *np.atleast_2d(predecessor_counts, successor_counts),
            np.atleast_1d(self_loop_counts),
        ]
    ).astype(int)
    column_indices = np.tile(np.arange(counts.shape[1]), (len(counts), 1))
    return (
        exchange.MoveGains(transitions)
        .of(np.atleast_1d(current_classes), column_indices, counts)
        .reshape(predecessor_counts.shape)
    )


@pytest.fixture(scope="module")
def model(spark):
    return perplexity.fit_class_model(
        documents(spark, TRAINING_ROWS), n_classes=8, shipped_words=8
    )


def test_move_gain_equals_change_in_log_likelihood():
    rng = np.random.default_rng(0)
    word_ids = rng.integers(0, 9, 400)
    classes = rng.integers(0, 4, 9)
    bigram_counts = np.zeros((9, 9))
    np.add.at(bigram_counts, (np.roll(word_ids, 1), word_ids), 1)

    def compute_transitions(target_class):
        membership = np.eye(4)[[target_class, *classes[1:]]]
        return membership.T @ bigram_counts @ membership

    predecessor_counts, successor_counts = (
        np.bincount(classes[1:], neighbor_counts[1:], 4)
        for neighbor_counts in (bigram_counts[:, 0], bigram_counts[0])
    )
    gains = compute_move_gains(
        compute_transitions(classes[0]),
        classes[0],
        predecessor_counts,
        successor_counts,
        bigram_counts[0, 0],
    )
    log_likelihoods = np.array(
        [
            exchange.log_likelihood(compute_transitions(target_class))
            for target_class in range(4)
        ]
    )
    assert gains == pytest.approx(log_likelihoods - log_likelihoods[classes[0]])


def test_batched_move_gains_match_per_word_likelihood_changes():
    rng = np.random.default_rng(1)
    word_ids = rng.zipf(1.4, 300) % 40
    classes = rng.integers(0, 5, 40)
    bigram_counts = np.zeros((40, 40), int)
    np.add.at(bigram_counts, (np.roll(word_ids, 1), word_ids), 1)
    membership = np.eye(5, dtype=int)[classes]
    off_diagonal = bigram_counts - np.diag(bigram_counts.diagonal())
    transitions = membership.T @ bigram_counts @ membership

    def compute_likelihood_change(word_id, target_class):
        new_membership = np.eye(5)[
            np.where(np.arange(40) == word_id, target_class, classes)
        ]
        return exchange.log_likelihood(
            new_membership.T @ bigram_counts @ new_membership
        ) - exchange.log_likelihood(transitions)

    gains = compute_move_gains(
        transitions,
        classes,
        off_diagonal.T @ membership,
        off_diagonal @ membership,
        bigram_counts.diagonal(),
    )
    assert gains.ravel() == pytest.approx(
        [compute_likelihood_change(*move) for move in np.ndindex(40, 5)], abs=1e-9
    )


def test_exchange_clustering_separates_words_by_role(model):
    history = model.clustering.history
    assert history == sorted(history) and history[-1] > history[0]
    classes_per_role = [
        set(get_word_classes(model, [word.encode().lower() for word in role]))
        for role in ROLES
    ]
    assert len(set.union(*classes_per_role)) == sum(map(len, classes_per_role))
    assert model.transition_probabilities().sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize(("stem", "shipped_words"), [("x" * 40, 100), ("x", 2)])
def test_long_and_rare_words_sharing_a_suffix_are_clustered_independently(
    spark, stem, shipped_words
):
    nouns, verbs = (
        [f"{role}{number}{stem}ing" for number in range(6)] for role in "nv"
    )
    rows = list(enumerate(f"the {noun} is {verb}" for noun in nouns for verb in verbs))
    fitted_model = perplexity.fit_class_model(
        documents(spark, rows), n_classes=8, shipped_words=shipped_words
    )
    eval_rows = [
        (0, f"the {nouns[0]} is {verbs[0]}"),
        (1, f"the {verbs[0]} is {nouns[0]}"),
    ]
    original, swapped = (
        perplexity.score_documents(documents(spark, eval_rows), fitted_model)
        .orderBy("doc_id")
        .collect()
    )
    assert original.score > swapped.score + 1


def test_classes_are_independent_of_shipped_words_block_size_and_relay_fan_in(
    spark, model, monkeypatch
):
    monkeypatch.setattr(tallies, "_SENDERS_PER_RELAY", 3)
    monkeypatch.setattr(perplexity, "_WORDS_PER_BLOCK", 7)
    other_model = perplexity.fit_class_model(
        documents(spark, TRAINING_ROWS, partitions=5), n_classes=8, shipped_words=2
    )
    assert other_model.clustering.history == model.clustering.history
    assert sorted(other_model.vocabulary.collect()) == sorted(
        model.vocabulary.collect()
    )


def test_transitions_count_each_bigram_once_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "_WORDS_PER_BLOCK", 4)
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices("abcdefghijkl", k=30))) for i in range(20)]
    fitted_model = perplexity.fit_class_model(
        documents(spark, rows), n_classes=5, passes=2, shipped_words=5
    )
    class_sequence = get_word_classes(
        fitted_model, [token for _, text in rows for token in tokenize(text)]
    )
    expected = np.zeros((5, 5), int)
    np.add.at(expected, (np.roll(class_sequence, 1), class_sequence), 1)
    assert fitted_model.clustering.transitions.tolist() == expected.tolist()


def test_scores_match_reference_for_frequent_rare_and_unseen_words(spark, model):
    tokens = [token for _, text in TRAINING_ROWS for token in tokenize(text)]
    word_counts = Counter(tokens)
    class_sequence = get_word_classes(model, tokens)
    class_counts = Counter(class_sequence)
    class_vocab_sizes = Counter(get_word_classes(model, list(word_counts)))
    transition_counts = Counter(zip([0, *class_sequence], class_sequence))

    def compute_probability(word, prev_class, word_class):
        smoothing_weight = 1 + sum(left == prev_class for left, _ in transition_counts)
        class_prior = (class_counts[word_class] + 1) / (len(tokens) + 8)
        singleton_rate = list(word_counts.values()).count(1) / len(tokens)
        transition_prob = (1 - singleton_rate) * (
            transition_counts[prev_class, word_class] + smoothing_weight * class_prior
        ) / (class_counts[prev_class] + smoothing_weight) + singleton_rate * class_prior
        return (
            transition_prob
            * (word_counts[word] + 1)
            / (class_counts[word_class] + class_vocab_sizes[word_class] + 1)
        )

    def build_expected_row(doc_id, text):
        words = tokenize(text)
        word_classes = get_word_classes(model, words)
        unigram_score = sum(
            math.log10((word_counts[word] + 1) / (len(tokens) + len(word_counts) + 1))
            for word in words
        )
        score = sum(
            math.log10(compute_probability(*step))
            for step in zip(words, [0, *word_classes], word_classes)
        )
        return (
            doc_id,
            len(words),
            sum(word in word_counts for word in words),
            len(tokens),
            unigram_score,
            score,
        )

    rows = [*TRAINING_ROWS, (500, "the unseen ÉLK sat"), (501, "dog hid " * 20_000)]
    scored_df = perplexity.score_documents(documents(spark, rows), model).drop(
        "key", "perplexity"
    )
    assert_same_rows(scored_df, [build_expected_row(*row) for row in rows])


def test_model_fitted_on_empty_corpus_treats_all_words_as_unseen(spark):
    fitted_model = perplexity.fit_class_model(documents(spark, []), passes=1)
    scored_df = perplexity.score_documents(
        documents(spark, [(1, "two words")]), fitted_model
    )
    assert_same_rows(
        scored_df.select("n_tokens", "n_known", "perplexity"), [(3, 0, 64.0)]
    )


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, small_dir
):
    report = queries.class_model_scores(spark, small_dir).collect()
    held_out_rows = [row for row in report if row.held_out]
    assert np.mean([row.score > row.base_score for row in held_out_rows]) > 0.9
    assert (
        10
        ** (
            -sum(row.score for row in held_out_rows)
            / sum(row.n_tokens for row in held_out_rows)
        )
        < 5100
    )

    tokens_by_doc = {
        row["doc_id"]: tokenize(row["text"])
        for row in read_landed_rows(small_dir, "documents")
    }
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in tokens_by_doc
    }
    word_counts = Counter(
        word
        for doc_id, words in tokens_by_doc.items()
        if not is_held_out[doc_id]
        for word in words
    )
    total, expected = word_counts.total(), []
    for doc_id, words in tokens_by_doc.items():
        unigram_score = sum(
            math.log10((word_counts[word] + 1) / (total + len(word_counts) + 1))
            for word in words
        )
        expected.append(
            (
                doc_id,
                is_held_out[doc_id],
                len(words),
                sum(word in word_counts for word in words),
                total,
                unigram_score,
            )
        )
    assert_same_rows([row[:6] for row in report], expected)
