"""Training rows partitioned into shards of bounded size and cached on the executors as arrays.

Keys are globally ordered by hash, and each shard holds a contiguous hash range. A key's index in that order
is therefore independent of both the input partitioning and the shard count. A lost shard is recomputed
from its lineage, and each pass over the shards is one Spark job.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rookwork.functions.columns import sql_column_list

# Maps each column name to an array with one value or one row of values per example.
Batch = dict[str, np.ndarray]

_ROWS_PER_SHARD = 250_000
_VALUES_PER_SHARD = 8_000_000
_SMALL_INPUT_SHARD_COUNT = 8
# Below this fraction of a full shard, the overhead of an extra task outweighs the added parallelism.
_MIN_SHARD_FILL_RATIO = 0.01
_RESULTS_PER_MERGE = 32
# Up to this total size, collecting the results of a pass is cheaper than merging them in an extra stage.
_MAX_DIRECT_COLLECT_BYTES = 1 << 20


class CachedShards:
    """Sharded rows, cached for the duration of a `with` block.

    `rows` must contain the key, `subset` ('train', or any other name for evaluation only), `inputs`, and any
    other columns the objective reads, all non-null. Rows with the same `key` are co-located and sorted by
    `within_key`, and `key_no` indexes the `n_keys` training keys. The shard `count` only affects
    parallelism; by default it is derived from the input size.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        within_key: Sequence[str] = (),
        count: int | None = None,
    ) -> None:
        counts_df = rows.selectExpr(
            "count_if(subset = 'train')", "count(*)", "coalesce(sum(size(inputs)), 0)"
        )
        self.n_train, n_rows, n_values = counts_df.first()
        self.count = count or choose_shard_count(n_rows, n_values)
        columns = [
            name for name in rows.columns if name not in (*key, *within_key, "subset")
        ]
        key_hash = f"shiftrightunsigned(xxhash64({sql_column_list(key)}), 32)"
        partitioned_df = rows.repartitionById(
            self.count, expr(f"int(shiftright({key_hash} * {self.count}, 32))")
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            expr(key_hash), *key, *within_key
        )
        packed_df = sorted_df.mapInArrow(
            partial(_pack_batches, key, columns), "subset string, arrays binary"
        )
        # Training reuses the same arrays in hundreds of short jobs; an RDD avoids query planning for each one.
        self._shards = packed_df.rdd.mapPartitionsWithIndex(
            partial(_unpack_partition, key)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        keys_per_shard = self._shards.mapValues(_count_training_keys).collectAsMap()
        self._first_keys = np.cumsum(
            [0, *(keys_per_shard.get(shard_no, 0) for shard_no in range(self.count))]
        )
        self.n_keys = int(self._first_keys[-1])

    @contextmanager
    def summing(
        self, work: Callable[..., dict], result_bytes: int
    ) -> Iterator[Callable[..., dict]]:
        """Yield a function that calls `work` with each shard's subsets and its arguments, and sums the results by name.

        Passes are short, so serialisation overhead matters. `work` is broadcast once and stays deserialised in the
        workers, and each pass sends only its arguments. `result_bytes` is the approximate size of one result. Unless
        the results are few and small, they are summed on the executors, so the driver receives one result per pass
        regardless of the shard count.
        """
        work_broadcast = self._shards.context.broadcast(
            _PickleByValue(partial(_apply_to_shards, work, self._first_keys))
        )
        sum_on_driver = self.count <= max(
            1, min(_RESULTS_PER_MERGE, _MAX_DIRECT_COLLECT_BYTES // result_bytes)
        )

        def sum_over_shards(*arguments: object) -> dict:
            # Spark would broadcast large arguments automatically, but would leak a file on every pass.
            args_broadcast = self._shards.context.broadcast(arguments)
            try:
                results = self._shards.mapPartitionsWithIndex(
                    lambda _, shards: work_broadcast.value(shards, args_broadcast.value)
                )
                return (
                    _sum_in_order(results.collect())
                    if sum_on_driver
                    else _tree_sum_on_executors(results, self.count)
                )
            finally:
                args_broadcast.destroy()

        try:
            yield sum_over_shards
        finally:
            work_broadcast.destroy()

    def __enter__(self) -> CachedShards:
        return self

    def __exit__(self, *_: object) -> None:
        self._shards.unpersist()


class _PickleByValue:
    """Wrapper that unpickles to the wrapped function, code included. A plain broadcast would pickle it by name only."""

    def __init__(self, function: Callable) -> None:
        self._pickled = cloudpickle.dumps(function)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def choose_shard_count(n_rows: int, n_values: int) -> int:
    """Return a shard count that bounds the shard size and still gives small inputs some parallelism."""
    size_in_shards = max(n_rows / _ROWS_PER_SHARD, n_values / _VALUES_PER_SHARD)
    return max(
        1,
        math.ceil(size_in_shards),
        min(_SMALL_INPUT_SHARD_COUNT, int(size_in_shards / _MIN_SHARD_FILL_RATIO)),
    )


def arrow_to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _pack_batches(
    key: Sequence[str], columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialise each batch into one row of arrays per subset, streaming so that the partition is never buffered."""
    for batch in batches:
        row_subsets = _column_to_numpy(batch["subset"])
        for subset in batch["subset"].unique().to_pylist():
            rows = batch.filter(row_subsets == subset)
            arrays = {name: _column_to_numpy(rows[name]) for name in (*key, *columns)}
            yield pa.record_batch(
                {
                    "subset": pa.array([subset], pa.string()),
                    "arrays": [pickle.dumps(arrays)],
                }
            )


def _column_to_numpy(column: pa.Array) -> np.ndarray:
    return (
        arrow_to_matrix(column)
        if pa.types.is_list(column.type)
        else column.to_numpy(zero_copy_only=False)
    )


def _unpack_partition(
    key: Sequence[str], shard_no: int, rows: Iterator
) -> Iterator[tuple[int, dict[str, Batch]]]:
    """Deserialise the packed rows of a partition sorted by key, and concatenate them into one batch per subset."""
    subsets = defaultdict(lambda: defaultdict(list))
    for row in rows:
        for name, values in pickle.loads(row.arrays).items():
            subsets[row.subset][name].append(values)
    if subsets:
        yield shard_no, {
            subset: _concat_batches(key, chunks) for subset, chunks in subsets.items()
        }


def _concat_batches(key: Sequence[str], chunks: dict[str, list[np.ndarray]]) -> Batch:
    """Concatenate each column's chunks, freeing them as they are used, and replace the key columns with `key_no`."""
    key_arrays = (np.concatenate(chunks.pop(name)) for name in key)
    key_no = np.r_[
        0, np.any([values[1:] != values[:-1] for values in key_arrays], axis=0).cumsum()
    ]
    return {name: np.concatenate(chunks.pop(name)) for name in list(chunks)} | {
        "key_no": key_no
    }


def _count_training_keys(subsets: dict[str, Batch]) -> int:
    return int(subsets["train"]["key_no"][-1]) + 1 if "train" in subsets else 0


def _apply_to_shards(
    work: Callable[..., dict],
    first_keys: np.ndarray,
    shards: Iterator,
    arguments: tuple,
) -> Iterator[tuple]:
    for shard_no, subsets in shards:
        reindexed = {
            name: rows | {"key_no": rows["key_no"] + first_keys[shard_no]}
            for name, rows in subsets.items()
        }
        yield shard_no, work(reindexed, *arguments)


def _tree_sum_on_executors(results: RDD, count: int) -> dict:
    """Sum results indexed below `count` by tree reduction. Unlike `treeReduce`, the final merge runs on an executor."""
    while count > _RESULTS_PER_MERGE:
        count = math.ceil(count / _RESULTS_PER_MERGE)
        results = results.partitionBy(
            count, lambda number: number // _RESULTS_PER_MERGE
        ).mapPartitionsWithIndex(_merge_partition_results)
    root_rdd = results.repartition(1).mapPartitionsWithIndex(_merge_partition_results)
    ((_, total),) = root_rdd.collect()
    # Shuffle files would otherwise accumulate over hundreds of passes. Cleanup stops at the cached shards.
    root_rdd.cleanShuffleDependencies()
    return total


def _merge_partition_results(
    number: int, results: Iterator[tuple[int, dict]]
) -> Iterator[tuple[int, dict]]:
    if results := list(results):
        yield number, _sum_in_order(results)


def _sum_in_order(results: list[tuple[int, dict]]) -> dict:
    """Sum results in index order, so that floating-point rounding does not depend on arrival order."""
    return reduce(
        _add_results, (result for _, result in sorted(results, key=itemgetter(0)))
    )


def _add_results(left: dict, right: dict) -> dict:
    merged = dict(left)
    for name, value in right.items():
        if name not in merged:
            merged[name] = value
        else:
            merged[name] = (
                _add_results(merged[name], value)
                if isinstance(value, dict)
                else merged[name] + value
            )
    return merged
