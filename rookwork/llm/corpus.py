"""Helpers for reading a corpus, keying its documents and joining results back to them.

Every operator in this package follows these conventions:

- A document's `key` is its ID plus a hash of its text, so IDs may be null or non-unique. The corpus is ordered by key,
  null IDs first. Duplicate rows (same ID and text) are each counted and all get the same result. Operators that remove
  only later occurrences of a passage therefore treat them as one document, since none of them comes first.
- Operators that return documents pass all other columns through, whatever their names. An input column with the same
  name as a result column is overwritten.
- Texts are never truncated. An empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    lit,
    row_number,
    sha2,
    struct,
    xxhash64,
)

from rookwork.functions.columns import quoted
from rookwork.llm.batches import KEY_TYPE
from rookwork.operators.joins import anti_join, lookup_join, semi_join


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang`, `source` and any other columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: `item_id` and `text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document embeddings: `vec_id` and `embedding`."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def doc_key() -> Column:
    """Build the non-null `key` column that identifies a document."""
    # Cast to the exact type the key has when read back from a table, so that joins on it can reuse the partitioning.
    return struct("doc_id", xxhash64("text")).cast(KEY_TYPE).alias("key")


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` modulo `n_folds` equals `fold`. A null ID belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def seeded_digest(column: str, seed: int) -> Column:
    """Return the hex SHA-256 of `<seed>:<id>` as a deterministic random value. A null ID is hashed as an empty string."""
    return sha2(
        concat(lit(f"{seed}:"), coalesce(col(column).cast("string"), lit(""))), 256
    )


def annotate_documents(
    docs: DataFrame, results: DataFrame, **columns: Column
) -> DataFrame:
    """Add or replace columns computed from `text` and from `results`, which must have at most one row per `key`.

    Results grow with the corpus, so this uses a shuffle hash join, which also avoids sorting the texts.
    """
    return _apply_keyed(
        docs,
        lambda keyed_df: lookup_join(keyed_df, results.hint("shuffle_hash"), ["key"]),
        columns,
    )


def filter_by_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose `key` appears in `keys_df`."""
    return _apply_keyed(
        docs,
        lambda keyed_df: semi_join(keyed_df, keys_df.select("key").distinct(), ["key"]),
        {},
    )


def without(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose `key` does not appear in `keys_df`."""
    return _apply_keyed(
        docs,
        lambda keyed_df: anti_join(keyed_df, keys_df.select("key").distinct(), ["key"]),
        {},
    )


def select_one_per_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose `key` appears in `keys_df`, deduplicated to one row per key."""

    def deduplicate_and_filter(keyed_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy("key").orderBy(
            xxhash64(struct(*keyed_df.drop("text").columns).cast("string"))
        )
        deduplicated_df = keyed_df.withColumn(
            "copy", row_number().over(key_window)
        ).where("copy = 1")
        return deduplicated_df.join(
            keys_df.select("key").distinct(), "key", "left_semi"
        )

    return _apply_keyed(docs, deduplicate_and_filter, {})


def _apply_keyed(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    columns: dict[str, Column],
) -> DataFrame:
    """Apply `transform` to the keyed documents, temporarily aliasing all columns but `text` to avoid name collisions."""
    aliases = {
        name: name if name == "text" else f"_column_{i}"
        for i, name in enumerate(docs.columns)
    }
    transformed_df = transform(
        docs.select(
            doc_key(),
            *(col(quoted(name)).alias(alias) for name, alias in aliases.items()),
        )
    )
    original_columns = {
        name.lower() if name.lower() in columns else name: col(alias)
        for name, alias in aliases.items()
    }
    output_columns = original_columns | columns
    return transformed_df.select(
        *(column.alias(f"_out_{i}") for i, column in enumerate(output_columns.values()))
    ).toDF(*output_columns)
