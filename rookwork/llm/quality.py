"""Quality filtering with adaptive thresholds per language and source.

Each rule is a ratio of two text statistics. Its distribution is summarised per language and source in a quantile
sketch, and a document fails the rule if it is an outlier within its own group. This allows for symbols in source code,
or long words in German, that would mark a document as low quality elsewhere.

Outlier distance is measured in multiples of the group's spread, its interquartile range (IQR). The IQR is zero when
most documents have a count of zero, so the spread has a lower bound: the step, or change in the ratio, caused by one
occurrence in the group's shortest 10% of documents. Steps are sketched like the ratios, so no threshold is hardcoded.

The sketch is a DDSketch (Masson et al. 2019): a histogram whose bucket bounds grow geometrically. Sketches merge by
summing counts, so Spark can aggregate them map-side and the result is independent of row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    map_from_entries,
    replace,
    size,
    struct,
    try_divide,
    when,
)

from rookwork.llm.batches import (
    WHITESPACE,
    TokenizedTexts,
    run_ids,
    map_texts,
    split_words,
)
from rookwork.llm.corpus import doc_key, text_bytes, without
from rookwork.operators.joins import lookup_join
from rookwork.sources.storage import ScratchDir


class QualityRule(NamedTuple):
    """A rule on the ratio of two signals, `part / whole`. Each occurrence increases `part` by `per_occurrence`."""

    name: str
    part: str
    whole: str
    per_occurrence: int = 1
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text with no words."""
        return try_divide(self.part, self.whole)

    def step(self) -> Column:
        """Return the increase in the ratio from one additional occurrence."""
        return try_divide(lit(self.per_occurrence), self.whole)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words"),
    QualityRule("capitals", "n_capitals", "word_chars"),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines"),
    # One repeat covers two trigrams, i.e. six words.
    QualityRule("repeated_words", "n_repeat_words", "n_words", per_occurrence=6),
)
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
GROUP_COLUMNS = ("lang", "source")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_STEP_SUFFIX = " step"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Ratio of each bucket's upper bound to its lower bound. Gives quantiles a relative error of at most 1%.
_BUCKET_GROWTH_FACTOR = 1.02
# Bucket index for zero values, negative enough that its bounds underflow to zero.
_ZERO_BUCKET = -(10**6)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_docs: int = 30,
) -> DataFrame:
    """Return each document's quality signals and pass/fail result, using thresholds fitted on all of `docs`.

    A null or missing `lang` or `source` forms its own group. Null or empty text has no words and always fails.
    A value equal to its threshold passes.
    """
    scratch = ScratchDir(docs.sparkSession)
    signals = scratch.keep(compute_signals(docs))
    return apply_thresholds(
        signals,
        compute_thresholds(
            scratch.keep(build_quantile_sketches(signals, rules)),
            iqr_multiplier,
            min_docs,
        ),
        rules,
    )


def filter_documents(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that pass `assess_quality`."""
    return without(docs, assess_quality(docs, **options).where(~col("kept")))


def compute_signals(docs: DataFrame) -> DataFrame:
    """Compute the `SIGNALS` counts over each document's full text, splitting words on ASCII whitespace.

    `word_chars` counts code points. Blank lines are ignored. `n_repeat_words` counts the words covered by a trigram
    that occurs at least twice in the text.
    """
    counts = map_texts(
        text_bytes(), _count_signals, ", ".join(f"{name} bigint" for name in SIGNALS)
    )
    group_cols = [
        (
            name
            if name in map(str.lower, docs.columns)
            else lit(None).cast("string").alias(name)
        )
        for name in GROUP_COLUMNS
    ]
    return docs.select(doc_key(), *group_cols, counts.alias("counts")).select(
        "key", "key.doc_id", *GROUP_COLUMNS, "counts.*"
    )


def build_quantile_sketches(
    signals: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build sketches of each rule's ratio and step, as a document count `n` per group, `rule` and `bucket`."""
    metrics = {rule.name: rule.value() for rule in rules} | {
        rule.name + _STEP_SUFFIX: rule.step() for rule in rules
    }
    values = explode(
        create_map(
            *(expr for name, value in metrics.items() for expr in (lit(name), value))
        )
    )
    bucket = coalesce(
        ceil(log("value") / math.log(_BUCKET_GROWTH_FACTOR)), lit(_ZERO_BUCKET)
    )
    non_null_df = signals.select(*GROUP_COLUMNS, values.alias("rule", "value")).where(
        isnotnull("value")
    )
    return non_null_df.groupBy(*GROUP_COLUMNS, "rule", bucket.alias("bucket")).agg(
        count("*").alias("n")
    )


def merge(sketches: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS) -> DataFrame:
    """Merge sketches by `group_cols`, to roll up to coarser groups or to combine unioned sketches of several corpora."""
    return sketches.groupBy(*group_cols, "rule", "bucket").agg(F.sum("n").alias("n"))


def compute_quartiles(
    sketches: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Compute the quartiles `q1` and `q3`, the 90th percentile `top_tenth` and the count `n_docs` per group and rule."""
    window = Window.partitionBy(*group_cols, "rule")
    cdf = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    bucket_value = (
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    quantiles = {"q1": 0.25, "q3": 0.75, "top_tenth": 0.9}
    quantile_aggs = [
        F.min(when(col("share") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        merge(sketches, group_cols)
        .withColumn("share", cdf)
        .groupBy(*group_cols, "rule")
        .agg(*quantile_aggs, F.sum("n").alias("n_docs"))
    )


def compute_thresholds(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_docs: int = 30
) -> DataFrame:
    """Compute a `bounds` map per group, from each rule to thresholds `iqr_multiplier` spreads beyond its quartiles.

    A group with fewer than `min_docs` documents has its bounds shrunk towards its language's, weighted by the shortfall.
    A small language is likewise shrunk towards the corpus. A group's spread is floored at its language's spread.
    """
    group_stats = (
        sketches.where(~col("rule").endswith(_STEP_SUFFIX))
        .select(*GROUP_COLUMNS, "rule")
        .distinct()
    )
    for level, group_cols in {
        "own": GROUP_COLUMNS,
        "language": GROUP_COLUMNS[:1],
        "corpus": (),
    }.items():
        group_stats = lookup_join(
            group_stats,
            _quartile_stats(sketches, group_cols, level),
            [*group_cols, "rule"],
        )
    spreads = {
        "language": col("language.spread"),
        "own": greatest("own.spread", "language.spread"),
    }

    def compute_bound(quartile: str, sign: int) -> Column:
        smoothed = col(f"corpus.{quartile}") + sign * iqr_multiplier * col(
            "corpus.spread"
        )
        for level, spread in spreads.items():
            weight = col(f"{level}.n_docs") / greatest(f"{level}.n_docs", lit(min_docs))
            smoothed = (
                weight * (col(f"{level}.{quartile}") + sign * iqr_multiplier * spread)
                + (1 - weight) * smoothed
            )
        return smoothed

    bounds = struct(
        compute_bound("q1", -1).alias("low"), compute_bound("q3", 1).alias("high")
    )
    return group_stats.groupBy(*GROUP_COLUMNS).agg(
        map_from_entries(collect_list(struct("rule", bounds))).alias("bounds")
    )


def apply_thresholds(
    signals: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Check each document's signals against its group's thresholds. A group without thresholds passes every rule.

    Adds `base_failed` (too short or repetitive regardless of group), `broken` (names of the failed rules) and `kept`.
    """

    def name_if_violated(rule: QualityRule) -> Column:
        bounds = col("bounds")[rule.name]
        too_low = (rule.value() < bounds["low"]) & lit(rule.two_sided)
        return when(too_low | (rule.value() > bounds["high"]), rule.name)

    check_cols = {
        "base_failed": F.expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
        "broken": array_compact(array(*map(name_if_violated, rules))),
    }
    checked_df = (
        lookup_join(signals, thresholds, GROUP_COLUMNS)
        .withColumns(check_cols)
        .drop("bounds")
    )
    return checked_df.withColumn("kept", ~col("base_failed") & (size("broken") == 0))


def _quartile_stats(
    sketches: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Return a struct of the quartiles, document count and `spread` for each group and rule."""
    is_step = col("rule").endswith(_STEP_SUFFIX)
    ratio_stats = (
        F.max(when(~is_step, col(stat))).alias(stat) for stat in ("q1", "q3", "n_docs")
    )
    spread = F.max(
        when(is_step, col("top_tenth")).otherwise(col("q3") - col("q1"))
    ).alias("spread")
    rule = replace("rule", lit(_STEP_SUFFIX)).alias("rule")
    return (
        compute_quartiles(sketches, group_cols)
        .groupBy(*group_cols, rule)
        .agg(struct(*ratio_stats, spread).alias(output_col))
    )


def _count_signals(texts: pa.Array) -> list[Sequence[int]]:
    words = split_words(texts)
    raw_texts = texts.to_pylist()
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    ]
    counts = {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, WHITESPACE + _CONTINUATION_BYTES))
            for text in raw_texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_capitals": [
            len(text) - len(text.translate(None, _CAPITALS)) for text in raw_texts
        ],
    }
    return [counts[name] for name in SIGNALS]


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    text_ids = run_ids(words.counts)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_keys = text_ids[starts]
    vocab_size = len(words.vocabulary)
    for offset in range(3):
        if (int(trigram_keys.max(initial=0)) + 1) * vocab_size >= 2**63:
            trigram_keys = np.unique(trigram_keys, return_inverse=True)[1]
        trigram_keys = trigram_keys * vocab_size + words.ids[starts + offset]
    order = np.argsort(trigram_keys)
    duplicate_idx = np.flatnonzero(np.diff(trigram_keys[order]) == 0)
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[
        starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]][:, None]
        + np.arange(3)
    ] = True
    return np.bincount(text_ids[is_repeated], minlength=len(words.counts))
