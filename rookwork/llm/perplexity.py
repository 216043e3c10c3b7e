"""Score texts with a class-based bigram model (Brown et al. 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | class of word)

Class transitions are smoothed towards the class frequencies by Witten-Bell interpolation, and further by the expected
out-of-vocabulary (OOV) rate, since the classes of OOV words are only estimates. Emissions use add-one smoothing over
the words of each class, plus one extra entry for its OOV words.

The count and class of every training word are stored in a distributed vocabulary table. A bounded lexicon of frequent
words is sent to the tasks, which removes the hot keys from the joins that look up the rest. Words with the same suffix
start in the same class, and each is then reassigned based on its own neighbours. An OOV word has no such statistics, so
it is scored in the class that contains the most words with its suffix.

Texts are tokenised by splitting on ASCII whitespace, lowercasing A to Z, and appending one end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from rookwork.llm.batches import (
    KEY_DDL,
    PADDING,
    Batches,
    hash_words,
    concat_texts,
    map_batches,
    offsets,
    run_ids,
    shards,
    slice_by_offsets,
    split_words,
    find_word_bounds,
)
from rookwork.llm.corpus import doc_key, text_bytes
from rookwork.llm.exchange import (
    HASHED_FLAG,
    N_SUFFIXES,
    Clustering,
    BlockLayout,
    cluster,
)
from rookwork.llm.tallies import MESSAGES
from rookwork.sources.storage import ScratchDir, materialize, releasing_shuffles

END = b""

_WORDS = "word binary, n bigint, hash bigint, ending int"
_ENDING_BYTES = 3
_WORDS_PER_BLOCK = 1 << 15
_TOKENS_PER_BLOCK = 1 << 20


class Lexicon:
    """A lookup table of distinct token hashes: the end token first, then the frequent words by descending count."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        self.hashes, self.counts = hashes, counts

    def units(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's unit id: its index in the lexicon, or its hash if it is not in the lexicon."""
        slots, overflow = self._index
        units = slots.take(hashes & len(slots) - 1).astype(np.int64)
        misses = np.flatnonzero(self.hashes.take(units) != hashes)
        overflow_idx = (
            pc.index_in(hashes[misses], pa.array(self.hashes[overflow]))
            .fill_null(-1)
            .to_numpy()
        )
        units[misses] = np.where(
            overflow_idx >= 0, np.append(overflow, 0)[overflow_idx], hashes[misses]
        )
        return units

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash table keyed by the low hash bits, and the indices of the words that overflow it.

        On a collision, the slot holds the index of the most frequent word.
        """
        slots = np.full(
            2 << len(self.hashes).bit_length(), len(self.hashes) - 1, np.int32
        )
        indices = np.arange(len(self.hashes), dtype=np.int32)
        home_slots = self.hashes & len(slots) - 1
        np.minimum.at(slots, home_slots, indices)
        return slots, np.flatnonzero(slots[home_slots] != indices)


class ClassModel(NamedTuple):
    """A fitted class-based bigram model. `vocabulary` holds the count `n` and the `class` of each training `word`.

    `types` is the number of distinct words per class. `unseen` maps each suffix bucket from `endings` to the class used
    for OOV words. `novel_share` is the fraction of training tokens that occur once, which estimates the OOV rate.
    """

    vocabulary: DataFrame
    lexicon: Lexicon
    clustering: Clustering
    types: np.ndarray
    unseen: np.ndarray
    novel_share: float

    def transition_probabilities(self) -> np.ndarray:
        """Return the smoothed transition matrix, where entry (i, j) is the probability that class j follows class i."""
        counts = self.clustering.transitions
        frequencies = (counts.sum(axis=0) + 1) / (counts.sum() + len(counts))
        prior_weight = np.count_nonzero(counts, axis=1, keepdims=True) + 1
        smoothed = (counts + prior_weight * frequencies) / (
            counts.sum(axis=1, keepdims=True) + prior_weight
        )
        return (1 - self.novel_share) * smoothed + self.novel_share * frequencies

    def emission_totals(self) -> np.ndarray:
        """Return the denominator of the add-one emission probabilities for each class."""
        return self.clustering.transitions.sum(axis=0) + self.types + 1


def fit_class_model(
    docs: DataFrame, n_classes: int = 64, passes: int = 8, shipped_words: int = 1 << 18
) -> ClassModel:
    """Count all unigrams and bigrams in the full texts, and cluster the entire vocabulary in `passes` passes.

    A null text is just an end token. `shipped_words` limits the lexicon sent to the tasks and does not affect classes
    or scores. If the input is empty, every word is OOV and all classes are equally likely.
    """
    if not 2 <= n_classes < 2**15:
        raise ValueError(
            "The boundary and the words need a class each, and classes are numbered in 16 bits."
        )

    spark = docs.sparkSession
    texts = docs.select(text_bytes())
    with ScratchDir(spark) as scratch, releasing_shuffles(spark):
        words = scratch.keep(_count_words(texts))
        n_words, n_tokens, n_singletons = words.selectExpr(
            "count(*)", "coalesce(sum(n), 0)", "count_if(n = 1)"
        ).first()
        lexicon = _build_lexicon(words, shipped_words)
        layout = BlockLayout(
            1 + max(n_words // _WORDS_PER_BLOCK, n_tokens // _TOKENS_PER_BLOCK),
            len(lexicon.hashes),
        )
        units = _assign_units(words, lexicon)
        clustering = cluster(
            units, _count_bigrams(texts, lexicon, layout), layout, n_classes, passes
        )
        vocabulary = materialize(
            units.join(clustering.classes, "unit").drop("unit", "hash")
        )
    suffix_counts = vocabulary.groupBy("ending", "class").count().toArrow()
    types = np.zeros((N_SUFFIXES, n_classes), np.int64)
    types[suffix_counts["ending"].to_numpy(), suffix_counts["class"].to_numpy()] = (
        suffix_counts["count"].to_numpy()
    )
    votes = np.where(types[:, 1:].any(axis=1, keepdims=True), types, types.sum(axis=0))
    oov_classes = 1 + votes[:, 1:].argmax(axis=1)
    oov_rate = n_singletons / max(n_tokens, 1)
    return ClassModel(
        vocabulary.drop("ending"),
        lexicon,
        clustering,
        types.sum(axis=0),
        oov_classes,
        oov_rate,
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute the log10 probability `score` and the per-token `perplexity` of each full text.

    Also returns `n_tokens`, the in-vocabulary token count `n_known`, the training token count `train_tokens`, and a
    baseline `unigram_score` from an add-one model without classes. A null or empty text is just an end token.
    """
    steps = np.log10(model.transition_probabilities() / model.emission_totals())
    lexicon = model.lexicon
    classes = model.clustering.shipped
    oov_classes = model.unseen

    def score_frequent_words(batches: Batches) -> Iterator[tuple]:
        for shard in shards(batches):
            yield shard["key"], *_score_frequent(
                _ShardTokens(shard["text"]), lexicon, classes, oov_classes, steps
            )

    def score_rare_words(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            yield batch["key"], batch["n_tokens"], *_add_rare_word_scores(batch, steps)

    schema = f"{KEY_DDL}, n_tokens bigint, n_known bigint, log_counts double, log_steps double"
    partial_scores = map_batches(
        docs.select(doc_key(), text_bytes()),
        score_frequent_words,
        f"{schema}, rare array<binary>, around binary",
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    # Use a shuffle hash join: the vocabulary is unique by word, so it has no skew, and the far larger token side needs
    # no sorting.
    rare_words = partial_scores.select("row", posexplode("rare").alias("at", "word"))
    matches = rare_words.join(model.vocabulary.hint("shuffle_hash"), "word")
    matches = (
        matches.repartition("row")
        .groupBy("row")
        .agg(collect_list(struct("at", "n", "class")).alias("found"))
    )
    train_tokens = int(model.clustering.transitions.sum())
    log_counts = col("log_counts")
    scored = map_batches(
        partial_scores.drop("rare").join(matches, "row", "left"),
        score_rare_words,
        schema,
    ).select(
        "key",
        "key.doc_id",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            log_counts
            - col("n_tokens") * float(np.log10(train_tokens + model.types.sum() + 1))
        ).alias("unigram_score"),
        (log_counts + col("log_steps")).alias("score"),
    )
    return scored.withColumn(
        "perplexity", F.pow(lit(10.0), -col("score") / col("n_tokens"))
    )


def endings(words: pa.Array) -> np.ndarray:
    """Hash the last `_ENDING_BYTES` bytes of each word into one of `N_SUFFIXES` suffix buckets."""
    suffixes = pc.binary_slice(words.cast(pa.large_binary()), -_ENDING_BYTES, 2**31)
    padded = pc.binary_slice(
        pc.binary_replace_slice(suffixes, 0, 0, bytes(4)), -4, 2**31
    )
    return (np.frombuffer(padded.buffers()[2], ">u4", len(words)) % N_SUFFIXES).astype(
        np.int32
    )


class _ShardTokens:
    """The concatenated tokens of a shard's texts. Text `i` has `counts[i]` tokens, including its empty end token."""

    def __init__(self, texts: pa.Array) -> None:
        data, bounds = concat_texts(texts, PADDING)
        self.data, (starts, ends) = data.lower(), find_word_bounds(data)
        word_offsets = np.searchsorted(starts, bounds)
        self.starts, self.ends = (
            np.insert(edges, word_offsets[1:], bounds[1:]) for edges in (starts, ends)
        )
        self.counts, self.hashes = np.diff(word_offsets) + 1, _hash_tokens(
            self.data, self.starts, self.ends
        )

    def words(self, indices: np.ndarray) -> pa.Array:
        """Return the tokens at the given indices, in order."""
        edges = np.append(
            np.column_stack([self.starts[indices], self.ends[indices]]), len(self.data)
        )
        return slice_by_offsets(self.data, edges).take(2 * np.arange(len(indices)))


def _hash_tokens(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (hash_words(data, starts, ends) >> 3 | HASHED_FLAG).view(np.int64)


def _count_words(texts: DataFrame) -> DataFrame:
    """Return one row per distinct token `word`, with its count `n`, its `hash` and its suffix bucket `ending`."""

    def count_tokens(batches: Batches) -> Iterator[tuple]:
        for shard in shards(batches):
            words = split_words(shard["text"], lower=True)
            yield words.vocabulary, np.bincount(words.ids)
            yield [END], [len(shard)]

    def add_hash_and_suffix(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            data, bounds = concat_texts(batch["word"], PADDING)
            yield *batch.columns, _hash_tokens(
                data, bounds[:-1], bounds[1:] - len(PADDING)
            ), endings(batch["word"])

    word_counts = (
        map_batches(texts, count_tokens, "word binary, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    return map_batches(word_counts, add_hash_and_suffix, _WORDS)


def _build_lexicon(words: DataFrame, shipped_words: int) -> Lexicon:
    """Build a lexicon of the most frequent words. A log2 histogram of the counts avoids sorting the long tail."""
    non_empty = words.where(length("word") > 0)
    magnitude = length(F.bin("n"))
    min_magnitude = 0
    n_selected = 0
    for min_magnitude, bucket_size in sorted(
        non_empty.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (n_selected := n_selected + bucket_size) >= shipped_words:
            break
    ranked = (
        non_empty.where(magnitude >= min_magnitude)
        .select("hash", "n")
        .orderBy(desc("n"), "hash")
    )
    top = ranked.limit(shipped_words).toArrow()
    n_end_tokens = words.where(length("word") == 0).agg(F.sum("n")).first()[0] or 0
    hashes = np.append(HASHED_FLAG, top["hash"].to_numpy())
    counts = np.append(n_end_tokens, top["n"].to_numpy())
    unique_idx = np.sort(np.unique(hashes, return_index=True)[1])
    return Lexicon(hashes[unique_idx], counts[unique_idx])


def _assign_units(words: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add each word's `unit` id. Only words frequent enough to be in the lexicon are looked up."""

    def look_up_units(batches: Batches) -> Iterator[tuple]:
        return (
            (*batch.columns, lexicon.units(batch["hash"].to_numpy()))
            for batch in batches
        )

    is_frequent = (col("n") >= int(lexicon.counts[-1])) | (col("hash") == HASHED_FLAG)
    frequent_words = map_batches(
        words.where(is_frequent), look_up_units, f"{_WORDS}, unit bigint"
    )
    return frequent_words.union(
        words.where(~is_frequent).withColumn("unit", col("hash"))
    )


def _count_bigrams(
    texts: DataFrame, lexicon: Lexicon, layout: BlockLayout
) -> DataFrame:
    """Count all bigrams of unit ids. Words outside the lexicon are identified by hash, so they need no lookup."""

    def count_pairs(batches: Batches) -> Iterator[list]:
        for shard in shards(batches):
            units = lexicon.units(_ShardTokens(shard["text"]).hashes)
            # The shard's last token is an end token, so np.roll puts an end token before every text.
            yield from (
                messages.columns
                for messages in layout.bigrams(np.roll(units, 1), units)
            )

    return map_batches(texts, count_pairs, MESSAGES)


def _score_frequent(
    tokens: _ShardTokens,
    lexicon: Lexicon,
    classes: np.ndarray,
    oov_classes: np.ndarray,
    steps: np.ndarray,
) -> tuple:
    """Return each text's partial score from the lexicon alone, along with its rare words (those not in the lexicon).

    Each rare word comes with three classes: the previous token's, its own fallback in case it is OOV, and the next
    token's. A neighbour that is also rare has class -1.
    """
    lexicon_idx = np.minimum(lexicon.units(tokens.hashes), len(classes))
    bounds = offsets(tokens.counts)
    counts = np.append(lexicon.counts, 0)
    token_classes = np.append(classes, -1)[lexicon_idx]
    prev_classes = np.roll(token_classes, 1)
    rare_idx = np.flatnonzero(token_classes < 0)
    terms = (
        (counts > 0)[lexicon_idx],
        np.log10(counts + 1)[lexicon_idx],
        np.pad(steps, (0, 1))[prev_classes, token_classes],
    )
    rare_words = tokens.words(rare_idx)
    rare_offsets = np.searchsorted(rare_idx, bounds)
    rare_lists = pa.ListArray.from_arrays(
        rare_offsets.astype(np.int32), rare_words.cast(pa.binary())
    )
    context = np.column_stack(
        [
            prev_classes[rare_idx],
            oov_classes[endings(rare_words)],
            token_classes[rare_idx + 1],
        ]
    ).astype(np.int32)
    packed = slice_by_offsets(
        context.ravel(), rare_offsets * 3 * context.itemsize
    ).cast(pa.binary())
    return (
        tokens.counts,
        *(np.add.reduceat(term, bounds[:-1]) for term in terms),
        rare_lists,
        packed,
    )


def _add_rare_word_scores(batch: pa.RecordBatch, steps: np.ndarray) -> tuple:
    """Add the rare words' scores to the partial sums from `_score_frequent`, using the vocabulary matches in `found`."""
    packed, bounds = concat_texts(batch["around"])
    context = np.frombuffer(packed, np.int32)
    (prev_cls, word_cls, next_cls), bounds = context.reshape(
        -1, 3
    ).T.copy(), bounds // (3 * context.itemsize)
    n_matches = pc.list_value_length(batch["found"]).fill_null(0).to_numpy()
    match_positions, match_counts, match_classes = (
        field.to_numpy() for field in batch["found"].flatten().flatten()
    )
    known_idx = bounds[run_ids(n_matches)] + match_positions
    counts = np.zeros(len(word_cls))
    word_cls[known_idx], counts[known_idx] = match_classes, match_counts
    # A transition between two rare words is counted once, with the second word.
    log_steps = steps[
        np.where(prev_cls < 0, np.roll(word_cls, 1), prev_cls), word_cls
    ] + np.where(next_cls < 0, 0, steps[word_cls, next_cls])
    row_idx = run_ids(np.diff(bounds))
    return (
        batch["n_known"].to_numpy() + n_matches,
        batch["log_counts"].to_numpy()
        + np.bincount(row_idx, np.log10(counts + 1), len(batch)),
        batch["log_steps"].to_numpy() + np.bincount(row_idx, log_steps, len(batch)),
    )
