"""Corpus-wide report queries, one per operator. Each takes a SparkSession and the directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
)

from rookwork.llm import (
    centroids,
    credentials,
    decontamination,
    doubling,
    importance,
    language,
    lines,
    packing,
    perplexity,
    pii,
    quality,
    repeats,
    simhash,
    spans,
)
from rookwork.llm.corpus import in_fold, read_benchmark, read_documents, read_embeddings
from rookwork.operators.relational import with_columns_evaluated_once
from rookwork.sources.storage import materialize, releasing_shuffles


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals and whether it passes the thresholds for its language and source."""
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = quality.assess_quality(read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id",
        *signal_cols,
        "base_failed",
        "kept",
        array_join("broken", ",").alias("broken_rules"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark items, with a hash of the matched item IDs."""
    matches_df = decontamination.find_matches(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return decontamination.add_contamination_stats(matches_df).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(cast(items AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest document ID in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, with counts and a hash of the pattern-based findings."""
    findings_df = credentials.find_secrets(read_documents(spark, data_dir))
    return _findings_report(findings_df, "secrets", list(credentials.PATTERNS))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are held out of training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    predictions = language.identify_language(
        docs, language.fit_filters(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, with a hash of the remaining bytes.

    A 50-word passage is often shorter than 400 bytes, so a second pass runs at half the length. `text` is the result of
    both passes, `n_removed_short` counts the bytes removed by the second, and `removed` is true if either removed any.
    """
    n_removed = spans.total_length(col("removed_spans"))
    first_pass_df = repeats.remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "text",
    )
    with releasing_shuffles(spark):
        first_pass_df = materialize(first_pass_df)
    second_pass_df = repeats.remove_repeats(first_pass_df, length=repeats.LENGTH // 2)
    any_removed = col("n_removed") + n_removed > 0
    return second_pass_df.select(
        *first_pass_df.columns,
        n_removed.alias("n_removed_short"),
        any_removed.alias("removed"),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a class-based model. One seventh are held out of training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    scores = perplexity.score_documents(
        docs, perplexity.fit_class_model(docs.where(~held_out))
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )
    return scores.select("doc_id", held_out.alias("held_out"), *metric_cols)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's position in the packed training sequences, with a checksum of its token IDs."""
    return packing.with_checksums(packing.pack(read_documents(spark, data_dir))).drop(
        "ids"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occurred earlier, and report each document's text and removed run and line counts."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    runs = coalesce("runs", array())
    removal_stats = {
        "n_runs": size(runs).cast("bigint"),
        "n_removed": spans.total_length(runs),
    }
    return lines.remove_line_runs(docs, lines.repeated_runs(docs), **removal_stats)


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a hash of the findings of the four most common kinds."""
    common_kinds = ("email", "ip", "card", "phone")
    findings_df = pii.find_personal_data(
        read_documents(spark, data_dir), always=common_kinds
    )
    return _findings_report(findings_df, "personal_data", common_kinds)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document repeat an earlier 20-word passage, with a hash of the remaining words."""
    deduped_df = doubling.remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_removed = spans.total_length(col("removed_words"))
    return with_columns_evaluated_once(
        deduped_df, words=regexp_extract_all(spans.valid_text(), lit(r"\S+"), 0)
    ).select(
        "doc_id",
        (size("words") + n_removed).alias("n_words"),
        n_removed.alias("n_removed"),
        sha2(array_join("words", " "), 256).alias("kept_sha256"),
        "longest_repeat",
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's importance weight relative to the benchmark, and its rank if it is in the 25% sample."""
    docs = read_documents(spark, data_dir)
    weighted_df = importance.compute_importance_weights(
        docs, importance.fit_log_ratios(docs, read_benchmark(spark, data_dir))
    )
    return importance.draw(weighted_df).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's cluster and squared distance, with the inertia and a hash of the cluster's centroid."""
    assignments, clusters = centroids.cluster_vectors(read_embeddings(spark, data_dir))
    cluster_stats = clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        clusters.agg(centroids.total_distance("inertia")).scalar().alias("inertia"),
        sha2("centroid_text", 256).alias("centroid_sha256"),
    )
    return assignments.join(cluster_stats, "cluster").select(
        *assignments.columns, *cluster_stats.columns[1:]
    )


def _findings_report(
    findings_df: DataFrame, findings_col: str, kinds: Sequence[str]
) -> DataFrame:
    findings = col(findings_col)
    return findings_df.select(
        "doc_id",
        *(
            size(spans.filter_by_kind(findings, [kind]))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(spans.listing(spans.filter_by_kind(findings, kinds)), 256).alias(
            "base_sha256"
        ),
        spans.listing(findings).alias("spans"),
    )
