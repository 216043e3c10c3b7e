"""Discounted sums over episodes of any length, computed with one shuffle of the steps and no caching.

Each run is split into blocks of at most 2^14 steps by the high bits of `seq`. Each block is collected into one row,
with steps deduplicated before the shuffle, and the shuffle output is read twice:

1. Each block is accumulated independently and reduced to one summary.
2. A scan over the summaries computes each block's carry-in from the blocks after it.
3. Each block is accumulated again, starting from its carry-in.

A return is linear in its block's carry-in. The summaries therefore also give the mean and standard deviation of an
episode that spans blocks, so standardising needs no extra pass over the steps.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, shiftright, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rookwork.functions.columns import double_literal, finite_or_null, aliased_columns
from rookwork.operators import scans
from rookwork.operators.features import standardized

# Serialise this module's code with the tasks that use it, so executors need only numpy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_KEY = ["run_id", "block"]
_MAX_STEPS_PER_BATCH = 1 << 16
_BLOCK_SUMMARY_SCHEMA = "block bigint, n_steps bigint, n_done bigint, first_sum double"
# Given the carry-in `later`, a segment's returns have mean `mean + slope * later` and sum of squared deviations
# `residual + (along + norm * later)^2`. Unlike the expanded polynomial, this form avoids catastrophic cancellation.
_MOMENTS_SCHEMA = "struct<ends_before bigint, n bigint, mean double, slope double, residual double, along double, norm double>"
_PRIOR_EPISODE_COUNT = scans.total("n_done").before()

ColumnArrays = dict[str, np.ndarray | pa.Array]


def build_step_blocks(steps_df: DataFrame, *measures: str) -> DataFrame:
    """Collect the deduplicated `steps` of each run and `block`, as structs of `seq`, `done` and the measures.

    Non-finite measures become null. Steps with a null `run_id` or `seq` cannot be assigned a block and are dropped.
    """
    step = struct(
        "seq",
        "done",
        *(finite_or_null(name).cast("double").alias(name) for name in measures),
    )
    block = shiftright(col("seq").cast("bigint"), scans.BLOCK_BITS).alias("block")
    valid_df = steps_df.where("run_id IS NOT NULL AND seq IS NOT NULL")
    return valid_df.groupBy("run_id", block).agg(collect_set(step).alias("steps"))


def compute_returns(blocks_df: DataFrame, gamma: float) -> DataFrame:
    """Return the steps from `build_step_blocks` with their `episode`, `discounted_return` and `standardized` return."""

    def summarize(batch: _BlockBatch) -> ColumnArrays:
        local_returns = batch.discounted(batch.measure("reward"), gamma)
        carry_weights = batch.discounted(np.zeros_like(local_returns), gamma, later=1.0)
        (mean, centred), (slope, direction) = batch.centred(
            local_returns
        ), batch.centred(carry_weights)
        norm = np.sqrt(batch.sums(direction**2))
        unit_vector = direction / np.where(norm > 0, norm, 1)[batch.stretch]
        projection = batch.sums(centred * unit_vector)
        residual = batch.sums((centred - projection[batch.stretch] * unit_vector) ** 2)
        terms = {
            "ends_before": batch.ends_before(),
            "n": batch.lengths,
            "mean": mean,
            "slope": slope,
        }
        moments = pa.record_batch(
            terms | {"residual": residual, "along": projection, "norm": norm}
        ).to_struct_array()
        return batch.summary(local_returns) | {
            "head": moments.take(batch.heads),
            "tail": moments.take(batch.tails),
        }

    def finalize(batch: _BlockBatch) -> ColumnArrays:
        returns = batch.discounted(
            batch.measure("reward"), gamma, batch.carried("later")
        )
        mean, centred = batch.centred(returns)
        stats = {
            "_n": batch.lengths.copy(),
            "_mean": mean,
            "_squares": batch.sums(centred**2),
        }
        for name, values in stats.items():
            values[batch.heads], values[batch.tails] = batch.carried(
                f"head{name}"
            ), batch.carried(f"tail{name}")
        return {"discounted_return": returns} | {
            name: values[batch.stretch] for name, values in stats.items()
        }

    summaries_df = _summarize_blocks(
        blocks_df, summarize, f"head {_MOMENTS_SCHEMA}, tail {_MOMENTS_SCHEMA}"
    )
    carries_df = _with_episode_stats(
        _compute_block_carries(summaries_df, later=_later(gamma))
    )
    returns_df = _compute_step_results(
        blocks_df,
        carries_df,
        finalize,
        "discounted_return double, _n bigint, _mean double, _squares double",
    )
    standardized_return = standardized("discounted_return", "_n", "_mean", "_squares")
    return returns_df.withColumn("standardized", standardized_return).drop(
        "_n", "_mean", "_squares"
    )


def compute_advantages(blocks_df: DataFrame, gamma: float, lam: float) -> DataFrame:
    """Return the steps of finished episodes with their `episode`, `td_target`, `delta` and `advantage`.

    `blocks_df` is the output of `build_step_blocks`.
    """

    def compute_td_terms(
        batch: _BlockBatch, next_block_value: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        value = batch.measure("value")
        next_value = np.roll(value, -1)
        next_value[batch.lasts] = next_block_value
        target = batch.measure("reward") + np.where(batch.done, 0, gamma * next_value)
        return target, target - value

    def summarize(batch: _BlockBatch) -> ColumnArrays:
        # The TD error of a block's last step depends on the next block's first value, so it is deferred to the scan.
        local_advantages = batch.discounted(
            compute_td_terms(batch, np.nan)[1], gamma * lam
        )
        value = batch.measure("value")
        last_gain = (batch.measure("reward") - value)[batch.lasts]
        return batch.summary(local_advantages) | {
            "first_value": value[batch.firsts],
            "last_gain": last_gain,
        }

    def finalize(batch: _BlockBatch) -> ColumnArrays:
        target, delta = compute_td_terms(batch, batch.carried("next_value"))
        advantage = batch.discounted(delta, gamma * lam, batch.carried("later"))
        is_finished = (
            batch.done[batch.ends][batch.stretch]
            | batch.carried("ends_later")[batch.block]
        )
        return {
            "td_target": target,
            "delta": delta,
            "advantage": advantage,
            "_finished": is_finished,
        }

    carries_df = _compute_block_carries(
        _summarize_blocks(blocks_df, summarize, "first_value double, last_gain double"),
        later=_later(
            gamma * lam, link=("last_gain", f"{double_literal(gamma)} * first_value")
        ),
        next_value=scans.lead_double("first_value"),
        ends_later=scans.total("n_done").from_end().before().then("{v} > 0"),
    )
    advantages_df = _compute_step_results(
        blocks_df,
        carries_df,
        finalize,
        "td_target double, delta double, advantage double, _finished boolean",
    )
    return advantages_df.where("_finished").drop("_finished")


class _BlockBatch:
    """The sorted steps of a batch of blocks, split into segments that end at an episode or block boundary.

    `block` and `stretch` hold each step's block and segment index. `firsts` and `lasts` index each block's first and
    last step, and `heads` and `tails` index its first and last segment. Numeric nulls are represented as NaN.
    """

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.rows = rows
        self.sizes = rows["steps"].value_lengths().to_numpy()
        steps = rows["steps"].flatten()
        self.block, self.lasts = (
            np.repeat(np.arange(len(rows)), self.sizes),
            np.cumsum(self.sizes) - 1,
        )
        self.firsts = self.lasts - self.sizes + 1
        self.steps = steps.take(np.lexsort((steps.field("seq").to_numpy(), self.block)))
        self.done = (
            self.steps.field("done").fill_null(False).to_numpy(zero_copy_only=False)
        )
        self.ends = np.union1d(np.flatnonzero(self.done), self.lasts)
        self.lengths = np.diff(self.ends, prepend=-1)
        self.stretch = np.repeat(np.arange(len(self.ends)), self.lengths)
        self.heads, self.tails = self.stretch[self.firsts], self.stretch[self.lasts]

    def measure(self, name: str) -> np.ndarray:
        return self.steps.field(name).to_numpy(zero_copy_only=False)

    def carried(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy(zero_copy_only=False)

    def ends_before(self) -> np.ndarray:
        """Return, for each segment, the number of episodes that end before it in its block."""
        return np.arange(len(self.ends)) - self.heads[self.block[self.ends]]

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.ends - self.lengths + 1)

    def centred(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean of each segment, and the values minus their segment's mean."""
        means = self.sums(values) / self.lengths
        return means, values - means[self.stretch]

    def discounted(
        self, values: np.ndarray, discount: float, later: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return each value plus `discount` times the next step's result. `later` is the carry-in from the next block.

        Each iteration doubles the number of steps that a result covers. Null values are treated as 0.
        """
        totals = np.where(np.isnan(values), 0, values)
        totals[self.lasts] += np.where(self.done[self.lasts], 0, discount * later)
        steps_left = self.ends[self.stretch] - np.arange(len(totals))
        for shift in (
            1 << power for power in range(int(steps_left.max()).bit_length())
        ):
            totals[:-shift] += np.where(
                steps_left[:-shift] >= shift, discount**shift * totals[shift:], 0
            )
        return totals

    def summary(self, totals: np.ndarray) -> ColumnArrays:
        n_done = self.tails - self.heads + self.done[self.lasts]
        key_columns = {name: self.rows[name] for name in _BLOCK_KEY}
        return key_columns | {
            "n_steps": self.sizes,
            "n_done": n_done,
            "first_sum": totals[self.firsts],
        }

    def numbered_steps(self) -> ColumnArrays:
        episode = (
            self.carried("episodes_before")[self.block]
            + self.ends_before()[self.stretch]
            + 1
        )
        step_columns = dict(zip(self.steps.type.names, self.steps.flatten()))
        return step_columns | {
            "run_id": self.rows["run_id"].take(self.block),
            "episode": episode,
        }


def _later(discount: float, link: tuple[str, str] | None = None) -> scans.Scan:
    """Build the scan for a block's carry-in: the discounted sum at the first step of the next block."""
    return (
        scans.discounted("first_sum", discount, "n_done > 0", link, "n_steps")
        .before()
        .then("coalesce({v}, 0D)")
    )


def _compute_block_carries(
    summaries_df: DataFrame, **named_scans: scans.Scan
) -> DataFrame:
    return scans.scan_across_blocks(
        summaries_df,
        ["run_id"],
        "block",
        episodes_before=_PRIOR_EPISODE_COUNT,
        **named_scans,
    )


def _with_episode_stats(carries_df: DataFrame) -> DataFrame:
    """Return each block's carries with the count, mean and sum of squared deviations of its first and last episode."""
    carry_cols = [*_BLOCK_KEY, "episodes_before", "later"]
    boundary_df = carries_df.selectExpr(
        *carry_cols, "inline(if(tail.ends_before = 0, array(head), array(head, tail)))"
    )
    moments = aliased_columns(
        mean="mean + slope * later", squares="residual + pow(along + norm * later, 2)"
    )
    segments_df = boundary_df.select(
        *carry_cols,
        *aliased_columns(episode="episodes_before + ends_before"),
        "n",
        *moments,
    )
    episode_window = "OVER (PARTITION BY run_id, episode)"
    means_df = segments_df.select(
        "*",
        *aliased_columns(
            _n=f"sum(n) {episode_window}",
            _mean=f"sum(n * mean) {episode_window} / sum(n) {episode_window}",
        ),
    )
    stats_df = means_df.select(
        "*",
        *aliased_columns(
            _squares=f"sum(squares + n * pow(mean - _mean, 2)) {episode_window}"
        ),
    )
    boundary_aggs = (("head", "min_by"), ("tail", "max_by"))
    agg_exprs = {
        prefix + name: f"{agg_func}({name}, episode)"
        for prefix, agg_func in boundary_aggs
        for name in ("_n", "_mean", "_squares")
    }
    return stats_df.groupBy(*carry_cols).agg(*aliased_columns(**agg_exprs))


def _summarize_blocks(
    blocks_df: DataFrame,
    summarize: Callable[[_BlockBatch], ColumnArrays],
    extra_schema: str,
) -> DataFrame:
    return _map_block_batches(
        blocks_df,
        summarize,
        StructType.fromDDL(f"{_BLOCK_SUMMARY_SCHEMA}, {extra_schema}").fields,
    )


def _compute_step_results(
    blocks_df: DataFrame,
    carries_df: DataFrame,
    finalize: Callable[[_BlockBatch], ColumnArrays],
    result_schema: str,
) -> DataFrame:
    step_fields = blocks_df.schema["steps"].dataType.elementType
    result_fields = StructType.fromDDL(f"episode bigint, {result_schema}")
    joined_df = blocks_df.join(carries_df, _BLOCK_KEY, "left")
    return _map_block_batches(
        joined_df,
        lambda batch: batch.numbered_steps() | finalize(batch),
        [*step_fields, *result_fields],
    )


def _map_block_batches(
    blocks_df: DataFrame, func: Callable[[_BlockBatch], ColumnArrays], fields: Sequence
) -> DataFrame:
    """Apply `func` to a bounded number of steps at a time. It must return `run_id` and `fields`, with NaN for null."""
    schema = StructType([blocks_df.schema["run_id"], *fields]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            chunk_ids = (
                np.cumsum(record_batch["steps"].value_lengths().to_numpy())
                // _MAX_STEPS_PER_BATCH
            )
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(record_batch)]
            ):
                columns = func(_BlockBatch(record_batch.slice(start, end - start)))
                arrays = [
                    pa.array(columns[field.name], field.type, from_pandas=True)
                    for field in arrow_schema
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return blocks_df.mapInArrow(process_partition, schema)
