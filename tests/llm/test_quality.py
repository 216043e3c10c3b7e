"""Tests for quality signals, quantile sketches and adaptive thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from rookwork.llm import quality, queries
from rookwork.llm.corpus import read_documents
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, read_landed_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_signals(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, n_uppercase = len(re.findall("[#*$%&|<>]", text)), len(
        re.findall("[A-Z]", text)
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        n_uppercase,
    )


def test_signals_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "É",
        "A#",
        "<😀>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\u2003",
        "\x1c",
        "\x85",
    ]
    rows = EDGE_CASE_ROWS + [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 150)))) for i in range(150)
    ]
    rows += [(200, "a a a a"), (201, "a a a"), (202, "x y z x y z")]
    signals_df = quality.compute_signals(documents(spark, rows)).select(
        "doc_id", *quality.SIGNALS
    )
    assert_same_rows(
        signals_df,
        [(doc_id, *reference_quality_signals(text or "")) for doc_id, text in rows],
    )


def test_merged_sketches_match_full_sketch_with_quartiles_within_one_percent(spark):
    rng = random.Random(2)
    lengths = [rng.randint(1, 900) for _ in range(300)]
    signals_df = quality.compute_signals(
        documents(spark, [(i, "x" * length) for i, length in enumerate(lengths)])
    ).cache()
    partial_sketches_df = quality.build_quantile_sketches(
        signals_df.where("doc_id < 100")
    ).union(quality.build_quantile_sketches(signals_df.where("doc_id >= 100")))
    assert_same_rows(
        quality.merge(partial_sketches_df), quality.build_quantile_sketches(signals_df)
    )
    quartiles = {
        row.rule: (row.q1, row.q3)
        for row in quality.compute_quartiles(partial_sketches_df).collect()
    }
    assert quartiles["word_length"] == pytest.approx(
        np.quantile(lengths, [0.25, 0.75], method="inverted_cdf"), rel=0.01
    )
    assert quartiles["symbols"] == (0, 0)


def test_uses_group_thresholds_and_falls_back_to_language_for_small_groups(spark):
    rng = random.Random(3)

    def generate_table_text():
        return generate_text(rng, 120).replace(" ", "| ")

    rows = [(i, generate_text(rng, 120), "north", None) for i in range(130)]
    rows += [(200 + i, generate_table_text(), "north", "tables") for i in range(35)]
    rows += [
        (300, generate_table_text(), "north", None),
        (301, generate_table_text(), "north", "tiny"),
        (302, generate_table_text(), None, None),
    ]
    rows += [
        (303, generate_text(rng, 49), "north", None),
        (304, "again and again " * 30, "north", None),
        (305, None),
    ]
    assessments = {
        row.doc_id: row
        for row in quality.assess_quality(documents(spark, rows)).collect()
    }
    assert {doc_id for doc_id, row in assessments.items() if not row.kept} == {
        300,
        301,
        302,
        303,
        304,
        305,
    }
    assert {doc_id for doc_id, row in assessments.items() if row.base_failed} == {
        303,
        304,
        305,
    }
    assert assessments[300].broken == ["symbols"]


def test_assessments_agree_with_quality_labels(spark, large_dir):
    assessments = {
        row.doc_id: row for row in queries.quality_rules(spark, large_dir).collect()
    }
    labeled_rows = [
        (label["quality"], assessments[label["doc_id"]])
        for label in read_landed_rows(large_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for is_good, row in labeled_rows
                if is_good and not row.base_failed
            ]
        )
        > 0.98
    )
    assert np.mean([row.kept for is_good, row in labeled_rows if not is_good]) < 0.2


def test_thresholds_adapt_per_group_and_assessments_match_exact_quantiles(
    spark, large_dir
):
    assessed_df = quality.assess_quality(read_documents(spark, large_dir), min_docs=1)
    thresholds = quality.compute_thresholds(
        quality.build_quantile_sketches(assessed_df), min_docs=1
    ).collect()
    for rule_name in ("symbols", "repeated_lines"):
        assert len({row.bounds[rule_name].high for row in thresholds}) > 1

    def compute_exact_stats(pdf, rule):
        q1, q3 = np.quantile(
            pdf[rule.part] / pdf[rule.whole], [0.25, 0.75], method="inverted_cdf"
        )
        return (
            q1,
            q3,
            max(
                q3 - q1,
                np.quantile(
                    rule.per_occurrence / pdf[rule.whole], 0.9, method="inverted_cdf"
                ),
            ),
        )

    docs_pdf = assessed_df.where("n_words > 0").drop("key").toPandas()
    n_unambiguous = 0
    for (lang, _), group_pdf in docs_pdf.groupby(["lang", "source"]):
        scaled_excess = []
        for rule in quality.RULES:
            (q1, q3, spread), lang_stats = compute_exact_stats(
                group_pdf, rule
            ), compute_exact_stats(docs_pdf[docs_pdf.lang == lang], rule)
            ratios = group_pdf[rule.part] / group_pdf[rule.whole]
            spread = max(spread, lang_stats[2])
            excess = (
                np.maximum(ratios - q3, (q1 - ratios) * rule.two_sided) - 3 * spread
            )
            # Each of the seven quantile terms in a threshold may have up to 1% relative error.
            scaled_excess.append(excess / (0.07 * max(q3, lang_stats[1], spread)))
        is_unambiguous = (
            np.abs(max_excess := np.max(scaled_excess, axis=0)) > 1
        ) | group_pdf.base_failed
        assert (group_pdf.kept == ((max_excess <= 0) & ~group_pdf.base_failed))[
            is_unambiguous
        ].all()
        n_unambiguous += is_unambiguous.sum()
    assert n_unambiguous > 0.95 * len(docs_pdf)


def test_corpus_without_lang_and_source_columns_is_a_single_group(spark):
    docs_df = documents(
        spark, [(1, generate_text(random.Random(4), 80)), (2, "short")]
    ).select("doc_id", "text")
    assert_same_rows(quality.filter_documents(docs_df).select("doc_id"), [(1,)])
