"""Exchange clustering: reassign words between classes to maximize the likelihood of a class bigram model.

The objective follows Brown et al. (1992) and the moves follow Kneser and Ney (1993). As in Uszkoreit and Brants (2008),
tasks propose moves for a subset of the vocabulary in parallel, using the class counts from the previous pass.

Rare words have too little context to cluster reliably, so moves are also scored by the classes of other words with the
same suffix (Clark 2003). Without this prior, rare words overfit their few contexts and held-out text scores worse.

Each word is a unit that is reassigned independently. Word bigram counts and class assignments stay distributed,
partitioned into blocks of units, with each unit's neighbours counted by class. After a pass, those counts are updated
incrementally for the words that moved. The classes of a bounded number of frequent words are sent to all tasks; any
other word that moved sends count deltas to its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookwork.llm.batches import (
    Batches,
    map_batches,
    run_ids,
    run_starts,
    mix_hashes,
    fast_argsort,
)
from rookwork.llm.tallies import (
    MESSAGES,
    SparseCounts,
    decode_messages,
    tree_aggregate_messages,
    concat_counts,
    unpack_counts,
)
from rookwork.sources.storage import ScratchDir, materialize

# Frequent words have sequential unit ids from 0. Any other word's id is a hash with this as its highest set bit.
HASHED_FLAG = 1 << 61
N_SUFFIXES = 4093

# `draw` is derived from the word's hash and used for sampling. `was` is the class that the word's neighbours still
# count it under, initially -1 (none).
_MEMBER_DTYPE = np.dtype(
    [
        ("unit", "<i8"),
        ("draw", "<u2"),
        ("ending", "<i2"),
        ("class", "<i2"),
        ("was", "<i2"),
    ]
)
_BLOCKS_SCHEMA = "block bigint, members binary, shipped binary, contexts binary"
_UNIT_BATCH_SIZE = 1 << 10
_COUNT_TABLE_SIZE = 64
# Smaller gains may be floating-point rounding error.
_MIN_GAIN = 1e-3


class BlockLayout(NamedTuple):
    """Partitioning of units by id modulo `n_blocks`, sorted within each block. The first `n_shipped` are frequent."""

    n_blocks: int
    n_shipped: int

    def by_unit(self, counts: SparseCounts) -> pa.RecordBatch:
        """Build messages that route each entry to its unit's block."""
        return counts.sent_to(counts.units % self.n_blocks)

    def by_pair(self, neighbours: SparseCounts) -> pa.RecordBatch:
        """Like `by_unit`, but salt the entries of frequent units so they are aggregated across all blocks."""
        salt = np.where(neighbours.units < HASHED_FLAG, neighbours.items >> 1, 0)
        return neighbours.sent_to((neighbours.units + salt) % self.n_blocks)

    def bigrams(self, left: np.ndarray, right: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield bigram count messages. A neighbour is encoded as twice its id, plus 1 if it follows the unit.

        A pair of frequent words is sent compactly, keyed by its first word. Any other pair is sent once for each rare
        word in it.
        """
        both_frequent, left_rare, right_rare = map(
            np.flatnonzero,
            (left | right < HASHED_FLAG, left >= HASHED_FLAG, right >= HASHED_FLAG),
        )
        rare_pairs = np.append(left[left_rare], right[right_rare]), np.append(
            right[left_rare] << 1 | 1, left[right_rare] << 1
        )
        for units, neighbour_codes in (
            left[both_frequent],
            right[both_frequent] << 1 | 1,
        ), rare_pairs:
            yield self.by_pair(
                SparseCounts(units, neighbour_codes, np.ones_like(units)).summed()
            )


class Clustering(NamedTuple):
    """The `class` of each `unit`, the class bigram counts, and the log likelihood initially and after each pass.

    `shipped` is a local copy of the frequent words' classes.
    """

    classes: DataFrame
    shipped: np.ndarray
    transitions: np.ndarray
    history: list[float]


def cluster(
    units: DataFrame,
    bigrams: DataFrame,
    layout: BlockLayout,
    n_classes: int,
    passes: int,
    seed: int = 0,
) -> Clustering:
    """Cluster each `unit`, given its `hash` and `ending` (suffix). `bigrams` holds messages from `BlockLayout.bigrams`.

    Unit 0 marks a text boundary and is the only member of class 0. Other units are initialized by suffix, so the first
    pass ignores the suffix prior. Each pass considers a fraction of the units, sampled by hash. A word moves only if it
    improves its score, and ties go to the lowest class. Simultaneous moves can cancel each other's gains, so a pass
    that lowers the likelihood is discarded and the sampling fraction is halved.
    """

    def extract_assignments(batches: Batches) -> Iterator[tuple]:
        return (
            (members["unit"], members["class"])
            for members in map(_unpack_members, _rows(batches))
        )

    spark = units.sparkSession
    with ScratchDir(spark) as scratch, ExitStack() as best_stack:
        neighbours = _build_neighbours(bigrams, layout, scratch)
        initial_blocks = _init_blocks(units, layout, n_classes)
        best = _compute_state(
            initial_blocks,
            neighbours,
            layout,
            n_classes,
            best_stack.enter_context(ScratchDir(spark)),
        )
        history, fraction, rng = (
            [log_likelihood(best.transitions)],
            0.8,
            np.random.default_rng(seed),
        )
        for pass_idx in range(passes):
            with ExitStack() as candidate_stack:
                reassigned = _reassign_classes(
                    best, pass_idx > 0, fraction, int(rng.integers(2**63))
                )
                candidate = _compute_state(
                    reassigned,
                    neighbours,
                    layout,
                    n_classes,
                    candidate_stack.enter_context(ScratchDir(spark)),
                )
                if log_likelihood(candidate.transitions) >= history[-1]:
                    best = candidate
                    best_stack.close()
                    best_stack.push(candidate_stack.pop_all())
                else:
                    fraction /= 2
            history.append(log_likelihood(best.transitions))
        classes = materialize(
            map_batches(
                best.blocks.select("members"),
                extract_assignments,
                "unit bigint, class int",
            )
        )
    return Clustering(classes, best.shipped, best.transitions, history)


def log_likelihood(transitions: np.ndarray) -> float:
    """Compute the part of the corpus log likelihood that depends on the class assignments."""
    return float(
        _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(axis=1)).sum()
    )


class MoveGains:
    """Computes the change in log likelihood from moving a word to another class, given the class bigram counts.

    A word's contexts are neighbour counts indexed by item: the preceding classes, then the following classes, then one
    item for self-loops. Each item adds its count to its row of `cells`, in the column of the word's class.
    """

    def __init__(self, transitions: np.ndarray, precision: type = np.float64) -> None:
        self.cells = np.vstack(
            [
                transitions,
                transitions.T,
                transitions.diagonal(),
                transitions.sum(axis=1),
            ]
        )
        # The last row holds the class totals, which have weight -2 in the log likelihood.
        self.weights = np.append(np.ones(len(self.cells) - 1), -2)
        # Nearly all counts are small, so precompute lookup tables to avoid repeating their logarithms.
        counts, items = np.divmod(
            np.arange(_COUNT_TABLE_SIZE * len(self.cells)), len(self.cells)
        )
        self.joining, self.leaving = (
            self._rows(items, sign * counts).astype(precision) for sign in (1, -1)
        )

    def of(
        self, current_class: np.ndarray, items: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the gain from moving each word, in isolation, to each class. Each word has a row of distinct items."""
        n_classes = self.cells.shape[1]
        words = np.arange(len(current_class))
        correction_idx, corrections, removal_correction = self._crossings(
            current_class, items, counts
        )
        counts = np.column_stack([counts, (counts * (items >= n_classes)).sum(axis=1)])
        items = np.column_stack(
            [items, np.full(len(current_class), len(self.cells) - 1)]
        )
        lookup_idx = (
            np.where(counts < _COUNT_TABLE_SIZE, counts, 0) * len(self.cells) + items
        )
        gains = self.joining.take(lookup_idx[:, 0], axis=0)
        for column in lookup_idx.T[1:]:
            gains += self.joining.take(column, axis=0)
        removal_gains = (
            self.leaving.take(lookup_idx * n_classes + current_class[:, None]).sum(
                axis=1
            )
            + removal_correction
        )
        if (is_large := counts >= _COUNT_TABLE_SIZE).any():
            word = np.nonzero(is_large)[0]
            item = items[is_large]
            count = counts[is_large]
            gains[word[run_starts(word)]] += np.add.reduceat(
                self._rows(item, count), run_starts(word)
            )
            np.add.at(
                removal_gains,
                word,
                self.weights[item]
                * _n_log_n_delta(self.cells[item, current_class[word]], -count),
            )
        np.add.at(gains.ravel(), correction_idx, corrections.astype(gains.dtype))
        gains += removal_gains.astype(gains.dtype)[:, None]
        gains[words, current_class] = 0
        return gains

    def _rows(self, items: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.weights[items, None] * (
            _n_log_n(self.cells[items] + counts[:, None]) - self._levels[items]
        )

    @cached_property
    def _levels(self) -> np.ndarray:
        return _n_log_n(self.cells)

    def _crossings(
        self, current_class: np.ndarray, items: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute corrections for the four cells where the old and new class intersect, which get several updates at once.

        Returns the flat indices of the affected moves, their corrections, and a per-word correction for all moves.
        """
        n_classes = self.cells.shape[1]
        words = np.arange(len(current_class))
        dense_counts = np.zeros(
            (len(current_class), 2 * n_classes + 1),
            np.min_scalar_type(-1 - counts.max()),
        )
        diagonal = self.cells[-2]
        dense_counts[words[:, None], items] = counts
        n_before, n_after, n_loops = (
            dense_counts[words, item].astype(np.int64)
            for item in (current_class, n_classes + current_class, 2 * n_classes)
        )
        removal_correction = _interaction_term(
            diagonal[current_class], -n_before, -n_after
        ) + _interaction_term(diagonal[current_class], -n_before - n_after, -n_loops)

        is_preceding = items < n_classes
        new_overlap = n_loops[:, None] + is_preceding * dense_counts.take(
            words[:, None] * dense_counts.shape[1] + is_preceding * n_classes + items
        )
        old_overlap = np.where(is_preceding, n_after[:, None], n_before[:, None])
        affected = np.flatnonzero(
            (new_overlap | old_overlap != 0) & (items < 2 * n_classes)
        )
        word = affected // items.shape[1]
        item = items.take(affected)
        count = counts.take(affected)
        within_class = _interaction_term(
            diagonal[item % n_classes], count, new_overlap.take(affected)
        )
        between_classes = _interaction_term(
            self.cells[item, current_class[word]], old_overlap.take(affected), -count
        )
        return (
            word * n_classes + item % n_classes,
            within_class + between_classes,
            removal_correction,
        )


class _ExchangeState(NamedTuple):
    """The blocks, the frequent words' classes, the class bigram counts, and the word counts by suffix and class.

    A block's `contexts` holds neighbour counts, keyed by the member's index in the block and the `MoveGains` item.
    """

    blocks: DataFrame
    shipped: np.ndarray
    transitions: np.ndarray
    endings: np.ndarray


def _rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _unpack_members(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(block["members"][0].as_py(), _MEMBER_DTYPE)


def _block(block_id: pa.Array, members: np.ndarray, contexts: pa.Array) -> pa.Table:
    """Build a `_BLOCKS_SCHEMA` row. `shipped` holds the new and old class of any frequent words, offset by one."""
    frequent = members[members["unit"] < HASHED_FLAG]
    moves = SparseCounts(frequent["unit"], frequent["class"] + 1, frequent["was"] + 1)
    packed_moves = pa.array([moves.packed() if len(frequent) else None], pa.binary())
    return pa.table(
        {
            "block": block_id,
            "members": [members.tobytes()],
            "shipped": packed_moves,
            "contexts": contexts,
        }
    )


def _init_blocks(units: DataFrame, layout: BlockLayout, n_classes: int) -> DataFrame:
    def build_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("unit", "ascending"), ("ending", "ascending")])
        unit, sample_hash, suffix = (
            rows[name].to_numpy() for name in ("unit", "draw", "ending")
        )
        classes = np.where(unit == 0, 0, 1 + suffix % (n_classes - 1))
        members = np.rec.fromarrays(
            [unit, sample_hash, suffix, classes, np.full(len(unit), -1)], _MEMBER_DTYPE
        )
        return _block(
            rows["block"][:1],
            members[run_starts(unit)],
            pa.array([concat_counts().packed()]),
        )

    keyed_units = units.selectExpr(
        f"unit % {layout.n_blocks} AS block",
        "unit",
        "int(hash % 65521) AS draw",
        "ending",
    )
    return keyed_units.groupBy("block").applyInArrow(build_block, _BLOCKS_SCHEMA)


class _Neighbours(NamedTuple):
    """Per-block adjacency lists (`entries`) for frequent and for rare units.

    A frequent unit lists only its frequent neighbours, which bounds its size; edges to rare units are stored with the
    rare unit. A block's own units are identified by their index among its frequent or its rare units, and `rare` is
    sorted by neighbour.
    """

    frequent: DataFrame
    rare: DataFrame


def _build_neighbours(
    bigrams: DataFrame, layout: BlockLayout, scratch: ScratchDir
) -> _Neighbours:
    def aggregate_bigrams(messages: pa.Table) -> pa.Table:
        entries = decode_messages(messages)
        pairs = entries.where(entries.units < HASHED_FLAG)
        rare = entries.where(entries.units >= HASHED_FLAG)
        units, neighbour_codes, counts = rare.where(fast_argsort(rare.units))
        by_neighbour = SparseCounts(
            neighbour_codes,
            run_ids(np.diff(run_starts(units), append=len(units))),
            counts,
        )
        to_frequent = by_neighbour.where(neighbour_codes < HASHED_FLAG).summed()
        to_rare = by_neighbour.where(neighbour_codes >= HASHED_FLAG)
        columns = {
            "pairs": pairs.summed(),
            "entries": concat_counts(
                to_frequent, to_rare.where(fast_argsort(to_rare.units))
            ),
        }
        return pa.table(
            {"block": messages["block"][:1]}
            | {name: [part.packed()] for name, part in columns.items()}
        )

    def emit_both_directions(batches: Batches) -> Iterator[list]:
        for row in _rows(batches):
            pairs = unpack_counts(row["pairs"])
            yield layout.by_unit(
                concat_counts(
                    pairs,
                    SparseCounts(pairs.items >> 1, pairs.units << 1, pairs.counts),
                )
            ).columns

    def pack_entries(messages: pa.Table) -> pa.Table:
        units, neighbour_codes, counts = decode_messages(messages)
        entries = SparseCounts(
            units // layout.n_blocks, neighbour_codes, counts
        ).summed()
        return pa.table({"block": messages["block"][:1], "entries": [entries.packed()]})

    grouped = tree_aggregate_messages(bigrams, layout.n_blocks, layout.by_pair).groupBy(
        "block"
    )
    aggregated = scratch.keep(
        grouped.applyInArrow(
            aggregate_bigrams, "block bigint, pairs binary, entries binary"
        )
    )
    frequent_edges = map_batches(
        aggregated.select("pairs"), emit_both_directions, MESSAGES
    ).groupBy("block")
    return _Neighbours(
        scratch.keep(
            frequent_edges.applyInArrow(pack_entries, "block bigint, entries binary")
        ),
        aggregated.drop("pairs"),
    )


def _compute_state(
    reassigned: DataFrame,
    neighbours: _Neighbours,
    layout: BlockLayout,
    n_classes: int,
    scratch: ScratchDir,
) -> _ExchangeState:
    """Update the blocks' contexts to match their members' classes, and aggregate the global counts all tasks need."""

    def sum_partition_totals(batches: Batches) -> Iterator[tuple]:
        totals = np.zeros((n_classes + N_SUFFIXES) * n_classes, np.int64)
        for block in _rows(batches):
            rows, classes, counts = unpack_counts(block["totals"])
            totals[rows * n_classes + classes] += counts
        yield np.flatnonzero(totals), totals[totals > 0]

    reassigned, (new_classes, old_classes) = scratch.keep(reassigned), np.zeros(
        (2, layout.n_shipped), np.int16
    )
    for row in _rows(reassigned.select("shipped").dropna().toArrow().to_batches()):
        units, new, old = unpack_counts(row["shipped"])
        new_classes[units], old_classes[units] = new - 1, old - 1
    blocks = scratch.keep(
        _update_contexts(
            reassigned, neighbours, new_classes, old_classes, layout, n_classes
        )
    )
    partial_totals = map_batches(
        blocks.select("totals"), sum_partition_totals, "cell bigint, n bigint"
    )
    cells = partial_totals.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros((n_classes + N_SUFFIXES, n_classes), np.int64)
    totals.ravel()[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return _ExchangeState(blocks, new_classes, totals[:n_classes], totals[n_classes:])


def _update_contexts(
    blocks: DataFrame,
    neighbours: _Neighbours,
    new_classes: np.ndarray,
    old_classes: np.ndarray,
    layout: BlockLayout,
    n_classes: int,
) -> DataFrame:
    """Update each block's contexts for the words that moved. `new_classes` and `old_classes` cover the frequent words.

    A delta for a frequent word is keyed by its unit id. A delta for a member of the sender's own block is keyed by the
    id that a frequent word at the same index would have, which is more compact than its hash.
    """

    def compute_deltas(
        edges: SparseCounts,
        new: np.ndarray,
        old: np.ndarray,
        is_self_loop: np.ndarray | bool,
    ) -> SparseCounts:
        """Compute count deltas for units whose left or right neighbour in `edges` moved from class `old` to `new`."""
        counts = np.where(is_self_loop, edges.counts * edges.items, edges.counts)
        added, removed = (
            np.where(is_self_loop, 2 * n_classes, edges.items * n_classes + classes)
            for classes in (new, old)
        )
        return concat_counts(
            SparseCounts(edges.units, added, counts),
            SparseCounts(edges.units, removed, -counts).where(old >= 0),
        ).summed()

    def route_to_own_block(block: pa.Table, deltas: SparseCounts) -> pa.RecordBatch:
        return layout.by_unit(
            deltas._replace(
                units=deltas.units * layout.n_blocks + block["block"][0].as_py()
            )
        )

    def compute_frequent_deltas(batches: Batches) -> Iterator[list]:
        has_moved = np.repeat(new_classes != old_classes, 2)
        for row in _rows(batches):
            adjacency = unpack_counts(row["entries"])
            member_idx, neighbour_codes, counts = adjacency.where(
                np.flatnonzero(has_moved[adjacency.items])
            )
            neighbour_ids = neighbour_codes >> 1
            unit_ids = member_idx * layout.n_blocks + row["block"][0].as_py()
            edges = SparseCounts(member_idx, neighbour_codes & 1, counts)
            yield route_to_own_block(
                row,
                compute_deltas(
                    edges,
                    new_classes[neighbour_ids],
                    old_classes[neighbour_ids],
                    neighbour_ids == unit_ids,
                ),
            ).columns

    def compute_rare_deltas(adjacency: pa.Table, block: pa.Table) -> pa.Table:
        members, (neighbour_codes, member_idx, counts) = _unpack_members(
            block
        ), unpack_counts(adjacency["entries"])
        neighbour_ids = neighbour_codes >> 1
        member_idx = member_idx + np.searchsorted(members["unit"], HASHED_FLAG)
        incoming = np.flatnonzero(
            (new_classes != old_classes)[
                neighbour_ids[: np.searchsorted(neighbour_ids, HASHED_FLAG)]
            ]
        )
        local_deltas = compute_deltas(
            SparseCounts(member_idx, neighbour_codes & 1, counts).where(incoming),
            new_classes[neighbour_ids[incoming]],
            old_classes[neighbour_ids[incoming]],
            False,
        )

        outgoing = np.flatnonzero((members["class"] != members["was"])[member_idx])
        moved_members = members.take(member_idx[outgoing])
        neighbour_ids = neighbour_ids[outgoing]
        starts = run_starts(neighbour_ids)
        edges = SparseCounts(
            run_ids(np.diff(starts, append=len(neighbour_ids))),
            ~neighbour_codes[outgoing] & 1,
            counts[outgoing],
        )
        neighbour_deltas = compute_deltas(
            edges,
            moved_members["class"],
            moved_members["was"],
            moved_members["unit"] == neighbour_ids,
        )
        neighbour_deltas = neighbour_deltas._replace(
            units=neighbour_ids[starts][neighbour_deltas.units]
        )
        neighbour_messages = [
            layout.by_unit(neighbour_deltas.where(mask))
            for mask in (
                neighbour_deltas.units < HASHED_FLAG,
                neighbour_deltas.units >= HASHED_FLAG,
            )
        ]
        return pa.Table.from_batches(
            [route_to_own_block(block, local_deltas), *neighbour_messages]
        )

    def apply_deltas(messages: pa.Table, block: pa.Table) -> pa.Table:
        deltas = decode_messages(messages)
        member_idx = deltas.units // layout.n_blocks
        is_hashed = deltas.units >= HASHED_FLAG
        member_idx[is_hashed] = np.searchsorted(
            _unpack_members(block)["unit"], deltas.units[is_hashed]
        )
        contexts = concat_counts(
            unpack_counts(block["contexts"]), deltas._replace(units=member_idx)
        ).summed()
        updated = block.drop_columns("contexts").append_column(
            "contexts", pa.array([contexts.packed()])
        )
        return updated.append_column(
            "totals",
            pa.array(
                [
                    _count_block_totals(
                        _unpack_members(block), contexts, n_classes
                    ).packed()
                ]
            ),
        )

    def cogroup_with_blocks(df: DataFrame):
        return df.groupBy("block").cogroup(
            blocks.toDF(*blocks.columns).groupBy("block")
        )

    frequent_deltas = map_batches(
        neighbours.frequent, compute_frequent_deltas, MESSAGES
    )
    rare_deltas = cogroup_with_blocks(neighbours.rare).applyInArrow(
        compute_rare_deltas, MESSAGES
    )
    messages = frequent_deltas.union(
        tree_aggregate_messages(rare_deltas, layout.n_blocks, layout.by_unit)
    )
    return cogroup_with_blocks(messages).applyInArrow(
        apply_deltas, f"{_BLOCKS_SCHEMA}, totals binary"
    )


def _count_block_totals(
    members: np.ndarray, contexts: SparseCounts, n_classes: int
) -> SparseCounts:
    """Return a block's partial class bigram counts, followed by rows of word counts by suffix and class."""
    classes, suffixes = (members[name].astype(np.int64) for name in ("class", "ending"))
    current_class, items, counts = contexts._replace(
        units=classes[contexts.units]
    ).summed()
    transitions = SparseCounts(
        current_class,
        np.where(items == 2 * n_classes, current_class, items - n_classes),
        counts,
    ).where(items >= n_classes)
    return concat_counts(
        transitions, SparseCounts(n_classes + suffixes, classes, np.ones_like(classes))
    ).summed()


def _reassign_classes(
    state: _ExchangeState, use_suffixes: bool, fraction: float, salt: int
) -> DataFrame:
    """Return the blocks with a sampled fraction of their members each moved independently to its best class."""
    transitions = state.transitions
    suffix_counts = (state.endings * use_suffixes).astype(np.float32)

    def propose_moves(batches: Batches) -> Iterator[list]:
        move_gains = MoveGains(transitions, np.float32)
        suffix_prior = np.log(suffix_counts + 1)
        for block in _rows(batches):
            members = _unpack_members(block).copy()
            contexts = unpack_counts(block["contexts"])
            members["was"] = members["class"]
            is_sampled = (members["class"] > 0) & (
                mix_hashes(members["draw"] ^ np.uint64(salt)) < fraction * 2**64
            )
            for member_idx, items, counts in _padded_context_batches(
                contexts, is_sampled
            ):
                current_class = members["class"][member_idx].astype(np.int64)
                suffix = members["ending"][member_idx]
                gains = move_gains.of(current_class, items, counts)
                gains += suffix_prior.take(suffix, axis=0)
                gains[np.arange(len(current_class)), current_class] = gains[:, 0] = (
                    np.log(suffix_counts[suffix, current_class].clip(1)) + _MIN_GAIN
                )
                best_class = gains.argmax(axis=1)
                members["class"][member_idx] = np.where(
                    best_class > 0, best_class, current_class
                )
            yield _block(block["block"], members, block["contexts"]).to_batches()[
                0
            ].columns

    return map_batches(
        state.blocks.drop("shipped", "totals"), propose_moves, _BLOCKS_SCHEMA
    )


def _padded_context_batches(
    contexts: SparseCounts, is_selected: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the selected members in batches of similar context length, with a row of items and of counts for each.

    Short rows are left-padded with copies of their first item, with a count of 0.
    """
    sizes = np.bincount(contexts.units, minlength=len(is_selected))
    ends = np.cumsum(sizes)
    widths = np.where(sizes < 8, sizes, sizes | 7).astype(np.uint16)
    members = np.flatnonzero(is_selected)[
        np.argsort(widths[is_selected], kind="stable")
    ]
    for start, end in pairwise([*run_starts(widths[members]), len(members)]):
        offsets_from_end = np.arange(int(widths[members[start]]), 0, -1)
        for member_idx in np.array_split(
            members[start:end], -((start - end) // _UNIT_BATCH_SIZE)
        ):
            entry_idx = ends[member_idx, None] - np.minimum(
                offsets_from_end, sizes[member_idx, None]
            )
            yield member_idx, contexts.items[entry_idx], contexts.counts[entry_idx] * (
                offsets_from_end <= sizes[member_idx, None]
            )


def _n_log_n_delta(counts: np.ndarray, delta: np.ndarray | int) -> np.ndarray:
    return _n_log_n(counts + delta) - _n_log_n(counts)


def _interaction_term(
    counts: np.ndarray, delta_a: np.ndarray, delta_b: np.ndarray
) -> np.ndarray:
    """Return the joint effect of two deltas on the same counts, minus the `_n_log_n_delta` of each alone."""
    both_nonzero = np.flatnonzero((delta_a != 0) & (delta_b != 0))
    interaction = np.zeros(len(counts))
    interaction[both_nonzero] = _n_log_n_delta(
        counts[both_nonzero] + delta_a[both_nonzero], delta_b[both_nonzero]
    ) - _n_log_n_delta(counts[both_nonzero], delta_b[both_nonzero])
    return interaction


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
