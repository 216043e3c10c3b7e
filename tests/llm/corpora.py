"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_arrow_table, frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "text_hash",
    "row",
    "count",
    "n",
    "size",
    "start",
    "end",
    "spans",
    "runs",
    "copy",
    "block",
    "origin",
    "fingerprint",
    "kept",
    "matches",
    "score",
    "word",
    "_column_0",
    "_keyed_0",
    "a.b",
)
CONFLICTING_SCHEMA = ", ".join(
    [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
)
# Null and duplicate IDs; null, empty and blank texts; a duplicate row; and UTF-8 characters of one to four bytes.
EDGE_CASE_ROWS = [
    (None, "a text without an id"),
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (9004, "the same row twice, Élan 😀 a\u00a0b \x00 c"),
    (9004, "the same row twice, Élan 😀 a\u00a0b \x00 c"),
    (9005, "one id"),
    (9005, "with two texts"),
    (-7, "?!"),
]
SYLLABLES = {
    "north": ("sk", "jø", "rn", "ve", "ld", "ha"),
    "south": ("ci", "ón", "ma", "lo", "za", "qu"),
    "east": ("ко", "ра", "ни", "ст", "во", "ль"),
}


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from the rows with the given number of partitions."""
    return frame(spark, DOCUMENTS_SCHEMA, rows).repartition(partitions)


def add_conflicting_columns(rows: Iterable[Sequence]) -> list[tuple]:
    """Append the conflicting columns to each row, using each column's name as its value."""
    return [(*row, *[None] * (5 - len(row)), *CONFLICTING_COLUMNS) for row in rows]


def write_corpus(
    data_dir: Path,
    rows: Iterable[Sequence],
    benchmark_items: Iterable[Sequence] = (),
    schema: str = DOCUMENTS_SCHEMA,
) -> str:
    """Write a corpus, one embedding per document and a benchmark as Parquet, and return the `data_dir` for a report."""
    corpus = make_arrow_table(schema, rows)
    embeddings = [
        (doc_id, [index / 7] * 64)
        for index, doc_id in enumerate(corpus["doc_id"].to_pylist())
    ]
    pq.write_table(corpus, data_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table(EMBEDDINGS_SCHEMA, embeddings), data_dir / "embeddings.parquet"
    )
    pq.write_table(
        make_arrow_table(BENCHMARK_SCHEMA, benchmark_items),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def generate_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    """Generate random text in a synthetic language, with sentence boundaries and line breaks."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices((" ", ". ", ".\n"), (20, 2, 1))[0] for word in words
    ).strip()
