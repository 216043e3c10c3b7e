"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are stored
bit-sliced, with one bit per language in every slot, so three reads give the bitmask of all languages that contain an
n-gram. The predicted language is the one with the most hits in a text, after correcting for expected false positives.

Tasks receive the filters for one bounded group of languages at a time. Each additional group takes another pass.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    shiftright,
    shiftrightunsigned,
    when,
)

from rookwork.llm.batches import (
    HASH_MULTIPLIER,
    Batches,
    map_batches,
    offsets,
    map_texts,
    mix_hashes,
    shards,
)
from rookwork.llm.corpus import text_bytes
from rookwork.operators.joins import lookup_join
from rookwork.operators.ranking import with_global_row_number
from rookwork.sources.storage import ScratchDir, materialize

UNDETERMINED = "und"
ORDERS = (1, 3, 5)
MIN_SCORE = 0.4
# Each language takes 256 KiB, so the group sent to the tasks never exceeds 128 MiB.
GROUP_SIZE = 512

_SLOT_BITS = 21
_SLOTS = 1 << _SLOT_BITS
_N_HASHES = 3
_SHARD_BYTES = 1 << 17
_COUNT_SHARD_BYTES = 1 << 21


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters for one group of languages.

    Bit `i % 8` of `slices[i // 8, slot]` holds that slot of the filter for `languages[i]`. If the model has more
    languages than fit in one group, `next_group` loads the next group's filters.
    """

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray
    orders: Sequence[int]
    next_group: Callable[[], LanguageFilters] | None = None


def fit_filters(
    labelled_docs: DataFrame,
    orders: Sequence[int] = ORDERS,
    min_share: float = 2e-6,
    contrast: float = 4.0,
    group_size: int = GROUP_SIZE,
) -> LanguageFilters:
    """Fit the Bloom filters on the full `text` of every row with a non-null `lang`.

    An n-gram is characteristic of a language if it makes up at least `min_share` of the language's n-grams and no other
    language uses it more than `contrast` times as often. This excludes foreign quotations and mislabelled rows, and
    bounds each filter's load. The number of languages is unlimited; `group_size` only bounds task memory.
    """
    hasher = _NgramHasher(orders)

    def count_ngrams(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for shard in shards(
                    [batch.filter(pc.equal(batch["lang"], lang))], _COUNT_SHARD_BYTES
                ):
                    hashes, counts = hasher.counted(shard)
                    yield pa.repeat(lang, len(hashes)), hashes.view(np.int64), counts

    texts = labelled_docs.where(isnotnull("lang")).select(
        col("lang").cast("string"), text_bytes()
    )
    partial_counts = map_batches(
        texts, count_ngrams, "lang string, gram bigint, n bigint"
    )
    with ScratchDir(labelled_docs.sparkSession) as scratch:
        counts = scratch.keep(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = scratch.keep(counts.groupBy("lang").agg(F.sum("n").alias("total")))
        languages = materialize(
            with_global_row_number(
                totals, [desc("total"), "lang"], "number", 0, scratch
            )
        )
        shares = lookup_join(counts, languages, ["lang"], "inner").selectExpr(
            "number", "gram", "n / total AS share"
        )
        frequent = shares.where(col("share") >= min_share)
        with_max_share = frequent.withColumn(
            "highest", F.max("share").over(Window.partitionBy("gram"))
        )
        words = materialize(
            _build_filter_words(
                with_max_share.where(col("share") * contrast >= col("highest"))
            )
        )

    def load_group(start: int) -> LanguageFilters:
        lang_rows = sorted(
            languages.where(col("number").between(start, start + group_size))[
                "number", "lang"
            ].collect()
        )
        group_words = words.withColumn("number", col("number") - start).where(
            col("number").between(0, group_size - 1)
        )
        filters = _build_bit_sliced_filters(
            [lang for _, lang in lang_rows[:group_size]], group_words.toArrow(), orders
        )
        return (
            filters._replace(next_group=partial(load_group, start + group_size))
            if lang_rows[group_size:]
            else filters
        )

    return load_group(0)


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score`.

    The score is the estimated fraction, from 0 to 1, of the text's n-grams that are characteristic of that language.
    Only `text` is read. Ties go to the language with the most training text. Null texts and texts without letters get
    `und` with score 0, as do all texts if the model has no languages.
    """
    predicted = _with_prediction(docs, filters, "lang_pred")
    return predicted.withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def filter_languages(
    docs: DataFrame,
    filters: LanguageFilters,
    allowed: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep documents identified as an `allowed` language with a score of at least `min_score`.

    By default, every language in the model is allowed. `lang` is overwritten with the prediction, which fills in
    missing labels and corrects wrong ones.
    """
    predicted_lang = col("lang.lang_pred")
    is_accepted = (predicted_lang != UNDETERMINED) & (col("lang.score") >= min_score)
    if allowed is not None:
        is_accepted &= predicted_lang.isin(list(allowed))
    return (
        _with_prediction(docs, filters, "lang")
        .where(is_accepted)
        .withColumn("lang", predicted_lang)
    )


class _NgramHasher:
    """Hashes the character n-grams of lowercased texts, collapsing each run of non-letters into one separator."""

    def __init__(self, orders: Sequence[int]) -> None:
        self.orders = orders

    @cached_property
    def _letters(self) -> np.ndarray:
        codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        return np.where(np.strings.isalpha(codes.view("U1")), codes, 0)

    def hashed(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram order, yield the hashes of the n-grams that contain a letter, and their per-text offsets."""
        padded = [
            f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
        ]
        codes = self._letters.take(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        bounds = offsets(np.array([len(text) for text in padded]))
        keep_mask = codes != 0
        keep_mask[1:] |= codes[:-1] != 0
        keep_mask[bounds[:-1]] = True
        codes = codes[keep_mask].astype(np.uint64)
        bounds = offsets(np.add.reduceat(keep_mask, bounds[:-1]))
        hashes = np.zeros(len(codes), np.uint64)
        in_bounds = np.ones(len(codes), bool)
        for order in range(1, max(self.orders) + 1):
            hashes = hashes * HASH_MULTIPLIER + np.roll(codes, 1 - order)
            if order in self.orders:
                valid = in_bounds & (hashes != 0)
                yield mix_hashes(hashes[valid] * HASH_MULTIPLIER + order), offsets(
                    np.add.reduceat(valid, bounds[:-1])
                )
            in_bounds[np.maximum(bounds[1:] - order, bounds[:-1])] = False

    def counted(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram hashes in a batch's texts and their counts."""
        chunks = [
            hashes
            for shard in shards([batch], _SHARD_BYTES)
            for hashes, _ in self.hashed(shard["text"])
        ]
        counts = pa.chunked_array(chunks, pa.uint64()).value_counts()
        return counts.field("values").to_numpy(), counts.field("counts").to_numpy()


def _build_filter_words(ngrams: DataFrame) -> DataFrame:
    """Return the non-zero 64-bit words of the filters, at most `_SLOTS / 64` rows per language."""
    probes = [
        shiftrightunsigned("gram", _SLOT_BITS * probe).bitwiseAND(_SLOTS - 1)
        for probe in range(_N_HASHES)
    ]
    slots = ngrams.select(
        "number", explode(array(*probes).cast("array<int>")).alias("slot")
    )
    words = slots.groupBy("number", shiftright("slot", 6).alias("word"))
    return words.agg(expr("bit_or(shiftleft(1L, slot % 64)) AS bits"))


def _build_bit_sliced_filters(
    languages: list[str], words: pa.Table, orders: Sequence[int]
) -> LanguageFilters:
    filters = np.zeros((len(languages), _SLOTS // 64), "<i8")
    filters[words["number"].to_numpy(), words["word"].to_numpy()] = words[
        "bits"
    ].to_numpy()
    slices = np.zeros(((len(languages) + 7) // 8, _SLOTS), np.uint8)
    for lang_idx, bits in enumerate(filters.view(np.uint8)):
        slices[lang_idx // 8] |= np.unpackbits(bits, bitorder="little") << (
            lang_idx % 8
        )
    fill_ratios = np.bitwise_count(filters.view(np.uint64)).sum(axis=1) / _SLOTS
    return LanguageFilters(languages, slices, fill_ratios**_N_HASHES, orders)


def _with_prediction(
    docs: DataFrame, filters: LanguageFilters, output_col: str
) -> DataFrame:
    """Add a struct column with the best `lang_pred` and `score` across all groups. Ties go to the earlier group."""
    best = _prediction_column(filters)
    while filters.next_group:
        docs = materialize(docs.withColumn(output_col, best))
        filters = filters.next_group()
        candidate = _prediction_column(filters)
        best = when(candidate["score"] > col(output_col)["score"], candidate).otherwise(
            col(output_col)
        )
    # The explode blocks predicate pushdown; without it, filtering on the prediction would score every text twice.
    return docs.withColumn(output_col, explode(array(best)))


def _prediction_column(filters: LanguageFilters) -> Column:
    predict = partial(
        _predict,
        filters=filters._replace(next_group=None),
        grams=_NgramHasher(filters.orders),
    )
    return map_texts(
        text_bytes(), predict, "lang_pred string, score double", _SHARD_BYTES
    )


def _predict(
    texts: pa.Array, filters: LanguageFilters, grams: _NgramHasher
) -> tuple[np.ndarray, np.ndarray]:
    if not filters.languages:
        return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
    hits = np.zeros((len(texts), len(filters.languages)))
    totals = np.zeros(len(texts))
    for hashes, bounds in grams.hashed(texts):
        slots = [
            (hashes >> (_SLOT_BITS * probe) & (_SLOTS - 1)).view(np.int64)
            for probe in range(_N_HASHES)
        ]
        masks = np.bitwise_and.reduce(
            [filters.slices.take(slot, axis=1) for slot in slots]
        )
        non_empty = np.flatnonzero(np.diff(bounds))
        for lang_idx in range(len(filters.languages)):
            is_hit = masks[lang_idx // 8] >> (lang_idx % 8) & 1
            hits[non_empty, lang_idx] += np.add.reduceat(
                is_hit, bounds[non_empty], dtype=np.uint32
            )
        totals += np.diff(bounds)
    # Correct for Bloom filter false positives, using hits = members + fp_rate * (total - members).
    fp_rates = filters.false_positive_rates
    scores = ((hits / np.maximum(totals, 1)[:, None] - fp_rates) / (1 - fp_rates)).clip(
        0, 1
    )
    return np.where(
        totals > 0, np.array(filters.languages)[scores.argmax(axis=1)], UNDETERMINED
    ), scores.max(axis=1)
