"""Sample documents that resemble a target corpus, using importance resampling (Xie et al. 2023).

Word n-grams are hashed into a fixed number of buckets. The log ratios of each bucket's relative frequency in the target
and in the corpus form one small array, so tasks can score whole texts without a shuffle. After adding Gumbel noise,
taking the top scores is equivalent to weighted sampling without replacement.

The cutoff is found without a global sort. A quantile sketch proposes a bracket of scores, exact row counts show whether
it contains the cutoff or must be widened, and only the rows within it are sorted.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Log ratios, weights and scores
are fixed-point integers, in thousandths of a natural log unit, so results do not depend on summation order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count_if,
    desc,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    percentile_approx,
    substring,
)

from rookwork.llm.batches import (
    Batches,
    map_batches,
    offsets,
    map_texts,
    concat_ranges,
    shards,
    split_words,
)
from rookwork.llm.corpus import filter_by_keys, doc_key, seeded_digest, text_bytes
from rookwork.operators.ranking import with_global_row_number
from rookwork.sources.storage import ScratchDir

PERCENT = 25
MIN_WORDS = 20
SEED = 7

_UNIT = 1000
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MARGIN_GROWTH_FACTOR = 4


class HashedNgramFeatures(NamedTuple):
    """Space-joined n-grams of 1 to `max_words` words. An n-gram's bucket is its CRC-32 modulo `n_buckets`."""

    max_words: int = 2
    n_buckets: int = 10_000

    def buckets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the buckets of all n-grams and the number of n-grams per text.

        N-gram strings are never materialized: each checksum is computed incrementally from that of its (n-1)-gram prefix.
        """
        words = split_words(texts, _SEPARATORS, lower=True)
        vocabulary = words.vocabulary.to_pylist()
        first_words = offsets(words.counts)[:-1]
        checksums = np.fromiter(map(zlib.crc32, vocabulary), np.uint32)[words.ids]
        yield checksums % self.n_buckets, words.counts

        space_prefixed_checksums = np.fromiter(
            map(zlib.crc32, vocabulary, repeat(zlib.crc32(b" "))), np.uint32
        )
        sizes, size_idx = np.unique(
            pc.binary_length(words.vocabulary).to_numpy() + 1, return_inverse=True
        )
        tables = _crc_shift_tables(sizes)
        for prefix_length in range(1, self.max_words):
            last_word_ids = words.ids[prefix_length:]
            prefix_checksums = checksums[:-1]
            checksums = space_prefixed_checksums[last_word_ids]
            table_start = size_idx[last_word_ids] << 8
            for byte, table in enumerate(tables):
                checksums ^= table[table_start + (prefix_checksums >> 8 * byte & 255)]
            counts = np.maximum(words.counts - prefix_length, 0)
            yield checksums[concat_ranges(first_words, counts)] % self.n_buckets, counts


class ScoreBracket(NamedTuple):
    """An inclusive score range from `low` to `high`, with exact counts of the rows above and within it."""

    low: int
    high: int
    n_above: int
    n_within: int


def fit_log_ratios(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> np.ndarray:
    """Compute each bucket's log ratio of target to corpus relative frequency, with add-one smoothing."""
    corpus_counts, target_counts = (
        (count_feature_buckets(df, features) + 1).astype(float) for df in (docs, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return np.array([math.floor(_UNIT * math.log(ratio)) for ratio in ratios])


def count_feature_buckets(
    docs: DataFrame, features: HashedNgramFeatures = HashedNgramFeatures()
) -> np.ndarray:
    """Count the features in each bucket over the full text of all documents. A task emits at most one row per bucket."""

    def count_partition(batches: Batches) -> Iterator[tuple]:
        totals = np.zeros(features.n_buckets, np.int64)
        for shard in shards(batches):
            for buckets, _ in features.buckets(shard["text"]):
                totals += np.bincount(buckets, minlength=features.n_buckets)
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_counts = map_batches(
        docs.select(text_bytes()), count_partition, "bucket bigint, n bigint"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(features.n_buckets, int)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def compute_importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    seed: int = SEED,
) -> DataFrame:
    """Compute each document's `n_words`, `n_features`, `weight` and `score`.

    `weight` is the floored mean of the features' log ratios, and `score` adds Gumbel noise to it. A null or empty text
    has no features and a weight of 0. The noise depends only on the seed and the id; all null ids get the same noise.
    """

    def compute_mean_log_ratios(texts: pa.Array) -> tuple[np.ndarray, ...]:
        totals, counts = 0, []
        for buckets, ngram_counts in features.buckets(texts):
            totals = totals + np.diff(
                offsets(log_ratios[buckets])[offsets(ngram_counts)]
            )
            counts.append(ngram_counts)
        return counts[0], sum(counts), totals // np.maximum(sum(counts), 1)

    weight_stats = map_texts(
        text_bytes(),
        compute_mean_log_ratios,
        "n_words bigint, n_features bigint, weight bigint",
    )
    uniform = (
        conv(substring(seeded_digest("doc_id", seed), 1, 8), 16, 10).cast("double")
        + 0.5
    ) / 2**32
    rows = docs.select(doc_key(), weight_stats.alias("weighed")).select(
        "key", "key.doc_id", "weighed.*"
    )
    return rows.withColumn("score", col("weight") + floor(-_UNIT * ln(-ln(uniform))))


def draw(
    scored: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    **bracket_options,
) -> DataFrame:
    """Sample the top-scoring rows from `compute_importance_weights` and add their `rank`.

    Sampled rows are ranked from 1 by descending score; other rows get null. The sample size is `percent` of the rows
    with at least `min_words`, rounded down. Ties are broken by ascending id, nulls first. Duplicate rows count
    separately and take consecutive ranks, up to the sample size.
    """
    if not 0 <= percent <= 100:
        raise ValueError(
            f"The share to draw must lie between 0 and 100 percent, not {percent}."
        )
    scratch = ScratchDir(scored.sparkSession)
    is_eligible = col("n_words") >= min_words
    rows = scratch.keep(scored.withColumn("row", monotonically_increasing_id()))
    n_eligible = rows.where(is_eligible).count()
    is_sampled = lit(False)
    if sample_size := percent * n_eligible // 100:
        bracket = find_bracket(
            rows.where(is_eligible), sample_size, n_eligible, **bracket_options
        )
        is_sampled = is_eligible & (
            _sample_sort_key()
            <= _sort_key_at_rank(rows.where(is_eligible), sample_size, bracket)
        )
    ranked = with_global_row_number(
        rows.where(is_sampled),
        [desc("score"), _sample_sort_key()],
        "rank",
        scratch=scratch,
    )
    return ranked.unionByName(rows.where(~is_sampled), allowMissingColumns=True).select(
        *scored.columns, "rank"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    seed: int = SEED,
    **options,
) -> DataFrame:
    """Return the documents that `draw` samples for similarity to the target's `text`, including all their duplicates."""
    ranked = draw(
        compute_importance_weights(
            docs, fit_log_ratios(docs, target, features), features, seed
        ),
        **options,
    )
    return filter_by_keys(docs, ranked.where("rank IS NOT NULL"))


def find_bracket(
    rows: DataFrame,
    rank: int,
    n_rows: int,
    accuracy: int = 10_000,
    margin: float = 2e-4,
) -> ScoreBracket:
    """Find a narrow score range that is guaranteed to contain the `rank`-th highest of the `n_rows` scores.

    The sketch is queried once, for the quantiles `margin` either side of that rank and at exponentially wider margins.
    The final fallback is the full score range, so the search terminates regardless of the sketch's `accuracy`.
    """
    target_probability = 1 - (rank - 0.5) / n_rows
    margins = [
        margin * _MARGIN_GROWTH_FACTOR**step
        for step in range(max(math.ceil(-math.log(margin, _MARGIN_GROWTH_FACTOR)), 1))
    ]
    probabilities = [
        min(max(target_probability + sign * width, 0.0), 1.0)
        for width in margins
        for sign in (-1, 1)
    ]
    sketch = percentile_approx("score", probabilities, accuracy)
    quantiles, *score_range = rows.agg(sketch, F.min("score"), F.max("score")).first()
    for low, high in dict.fromkeys(zip(quantiles[::2], quantiles[1::2])):
        n_above, n_below = rows.agg(
            count_if(col("score") > high), count_if(col("score") < low)
        ).first()
        if n_above < rank <= n_rows - n_below:
            return ScoreBracket(low, high, n_above, n_rows - n_above - n_below)
    return ScoreBracket(*score_range, 0, n_rows)


def _sample_sort_key() -> Column:
    """Return the ascending sort key for sampling. `row` only breaks ties between duplicate rows."""
    return array(-col("score"), "key.doc_id", "key.text_hash", "row")


def _sort_key_at_rank(rows: DataFrame, rank: int, bracket: ScoreBracket) -> Column:
    """Return the sort key of the row at `rank` as a literal. Tied scores may make the bracket large."""
    bracket_keys = rows.where(col("score").between(bracket.low, bracket.high)).select(
        _sample_sort_key().alias("standing")
    )
    with ScratchDir(rows.sparkSession) as scratch:
        ranked = with_global_row_number(
            bracket_keys, ["standing"], "place", bracket.n_above + 1, scratch
        )
        (cutoff_row,) = ranked.where(col("place") == rank).collect()
    return array(*(lit(value).cast("bigint") for value in cutoff_row.standing))


def _crc_shift_tables(sizes: np.ndarray) -> np.ndarray:
    """Build lookup tables for the contribution of each of a CRC-32's four bytes after more bytes are appended.

    Each table has 256 entries per appended length in `sizes`. The contribution is linear in the bits, so it is computed
    for each single bit and combined with XOR.
    """
    zero_buffers = [bytes(size) for size in sizes.tolist()]
    bit_effects = np.array(
        [
            [
                zlib.crc32(buffer, 1 << bit) ^ zlib.crc32(buffer)
                for buffer in zero_buffers
            ]
            for bit in range(32)
        ],
        np.uint32,
    )
    tables = np.zeros((4, len(zero_buffers), 1), np.uint32)
    for bit in range(8):
        tables = np.concatenate([tables, tables ^ bit_effects[bit::8, :, None]], axis=2)
    return tables.reshape(4, len(zero_buffers) << 8)
