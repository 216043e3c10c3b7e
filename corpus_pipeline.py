"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All stages except the last
preserve their input columns, regardless of name, and every stage returns an empty DataFrame for empty input.
Texts are never truncated, and duplicate rows are treated identically until the near-duplicate stage keeps one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from rookwork import cli
from rookwork.llm import decontamination, language, lines, packing, simhash
from rookwork.llm.corpus import read_benchmark, read_documents
from rookwork.sources.storage import ScratchDir, materialize, releasing_shuffles


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no `wanted` language, and set `lang` on the rest.

    The filters are fitted on all labelled documents, and `wanted` defaults to all of their languages. Each document
    is classified by its text alone, with ties going to the language with the most text. If `lang` is missing or has
    no labels, no filters can be fitted and every text that contains a letter is kept.
    """
    if "lang" in docs.columns and (filters := language.fit_filters(docs)).languages:
        return language.filter_languages(docs, filters, wanted)
    return docs.where(col("text").rlike(r"\p{L}"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines, drop texts that end up blank or null, and update `n_chars`."""
    cleaned = lines.drop_repeated_lines(docs).where(col("text").rlike(r"\S"))
    return (
        cleaned.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster.

    Line deduplication has already removed the lines that near-duplicates share, so documents are also compared by
    their original text in the `documents` table.
    """
    return simhash.drop_near_duplicates(docs, originals=read_documents(spark, sf_dir))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequence pieces with their ids. A null or empty text becomes a single end token."""
    return packing.with_checksums(packing.pack(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's output is written to shared storage and read back by the next."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with ScratchDir(spark) as scratch, releasing_shuffles(spark):
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` and assemble the pieces into one padded row of token ids per sequence."""
    return packing.sequences(run(spark, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, producing either `pieces` or `sequences`."""
    cli.main(argv, {"pieces": run, "sequences": training_sequences})


if __name__ == "__main__":
    main()
