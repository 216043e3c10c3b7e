"""Fingerprints of molecule graphs, the features that the molecule agents' networks read (Rogers and Hahn 2010).

A molecule is one row, so no join is needed. Each Arrow batch is relabelled as one large graph, which is
linear in the number of bonds, where array lambdas would search all bonds once per atom.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, arrow_udf, col

from rookwork.models.shards import matrix_to_arrow
from rookwork.operators.molecules import HORIZON

N_BITS = 2048


def compute_graph_fingerprints(
    molecules: DataFrame, key: Sequence[str], radius: int = 3, n_bits: int = N_BITS
) -> DataFrame:
    """Each molecule once, with its number of distinct neighbourhoods up to `radius` and their sorted set of `bits`.

    An atom's label starts as its element. At each radius it becomes a hash of the previous label and of the
    multiset of (bond order, neighbour's label), so the numbering of atoms and the order of bonds do not matter.
    """

    @arrow_udf("n_labels int, bits array<int>")
    def fingerprint(atoms: pa.Array, bonds: pa.Array) -> pa.Array:
        sizes = _array_lengths(atoms)
        labels = _compute_atom_labels(
            atoms.flatten(), *_directed_edges(bonds, sizes), radius
        )
        owners = np.tile(
            np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes), radius + 1
        )
        label_starts, _ = _distinct_hashes_per_group(
            owners, labels, len(sizes), 2**63 // len(sizes)
        )
        bit_starts, bits = _distinct_hashes_per_group(
            owners, labels, len(sizes), n_bits
        )
        columns = [
            np.diff(label_starts),
            pa.ListArray.from_arrays(bit_starts, bits.astype(np.int32)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_labels", "bits"])

    return (
        molecules.select(*key, fingerprint("atoms", "bonds").alias("_print"))
        .select(*key, "_print.*")
        .distinct()
    )


def pack_observation(bits: str, steps_left: str) -> Column:
    """What an agent sees of a candidate, as a short array: its fingerprint in words of 32 bits, then the steps left."""

    @arrow_udf("array<int>")
    def words(set_bits: pa.Array) -> pa.Array:
        flags = np.zeros((len(set_bits), N_BITS), bool)
        flags[
            np.repeat(np.arange(len(set_bits)), _array_lengths(set_bits)),
            set_bits.flatten().to_numpy(),
        ] = True
        return matrix_to_arrow(np.packbits(flags, axis=1).view("<i4"))

    return array_append(words(bits), col(steps_left))


def unpack_observations(packed: np.ndarray) -> np.ndarray:
    """Network inputs from rows of `packed_observation`: one per bit, then the share of the episode that is left."""
    flags = np.unpackbits(
        np.ascontiguousarray(packed[:, :-1], "<i4").view(np.uint8), axis=1
    )
    return np.hstack([flags, packed[:, -1:] / HORIZON], dtype=np.float32)


def _directed_edges(
    bonds: pa.Array, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct bond between two existing atoms, both ways, as atom, neighbour and hashed order."""
    owner = np.repeat(np.arange(len(sizes)), _array_lengths(bonds))
    a, b, order = (
        field.fill_null(-1).to_numpy() for field in bonds.flatten().flatten()
    )
    low, high = np.minimum(a, b), np.maximum(a, b)
    sound = (0 <= low) & (low < high) & (high < sizes[owner])
    first_atom = (sizes.cumsum() - sizes)[owner[sound]]
    low = low[sound] + first_atom
    high = high[sound] + first_atom
    order = _splitmix64(order[sound])
    _, kept = np.unique(
        _splitmix64(_splitmix64(low) + high.astype(np.uint64)) ^ order,
        return_index=True,
    )
    return (
        np.r_[low[kept], high[kept]],
        np.r_[high[kept], low[kept]],
        np.tile(order[kept], 2),
    )


def _compute_atom_labels(
    elements: pa.Array,
    atom: np.ndarray,
    neighbour: np.ndarray,
    order: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Every atom's label at radius 0, then at radius 1, and so on."""
    coded = elements.dictionary_encode(null_encoding="encode")
    digests = (
        hashlib.blake2b(repr(name).encode(), digest_size=8).digest()
        for name in coded.dictionary.to_pylist()
    )
    by_radius = [np.frombuffer(b"".join(digests), "<u8")[coded.indices.to_numpy()]]
    for _ in range(radius):
        # A sum of hashes stands for a multiset.
        combined = _splitmix64(by_radius[-1])
        np.add.at(combined, atom, _splitmix64(by_radius[-1][neighbour] ^ order))
        by_radius.append(_splitmix64(combined))
    return np.concatenate(by_radius)


def _distinct_hashes_per_group(
    owners: np.ndarray, hashes: np.ndarray, n_owners: int, modulus: int
):
    """Where each owner's values start, and the sorted distinct values of its hashes below the modulus."""
    keys = np.sort(owners * modulus + hashes % modulus)
    owners, values = np.divmod(
        np.r_[keys[:1], keys[1:][keys[1:] != keys[:-1]]], modulus
    )
    return (
        np.searchsorted(owners, np.arange(n_owners + 1, dtype=np.uint64)).astype(
            np.int32
        ),
        values,
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 hash (Steele et al. 2014)."""
    bits = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return bits ^ (bits >> 31)


def _array_lengths(arrays: pa.Array) -> np.ndarray:
    return arrays.value_lengths().fill_null(0).to_numpy()
