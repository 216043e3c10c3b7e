"""Test aggregation, message encoding and serialization of sparse counts across integer widths."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rookwork.llm.tallies import SparseCounts, decode_messages, unpack_counts


@pytest.mark.parametrize(
    ("unit", "item", "count"),
    [(1, 1, 1), (99, 99, 9), (2**30, 2**20, 2**40), (2**58, 2**58, 1)],
)
@pytest.mark.parametrize("size", [0, 300])
def test_sums_match_counter_and_serialization_round_trips(unit, item, count, size):
    rng = np.random.default_rng(30)
    expected = Counter()
    sparse_counts = SparseCounts(
        unit * rng.integers(0, 9, size),
        item * rng.integers(0, 9, size),
        count * rng.integers(-2, 3, size),
    )
    for *key, delta in zip(*sparse_counts):
        expected[*key] += delta
    totals = sparse_counts.summed()
    assert sorted(zip(*totals)) == sorted(
        (*key, total) for key, total in expected.items() if total
    )
    assert sorted(
        zip(*decode_messages(sparse_counts.sent_to(sparse_counts.units % 7)))
    ) == sorted(zip(*sparse_counts))
    sorted_totals = totals._replace(counts=np.abs(totals.counts)).where(
        np.argsort(totals.units)
    )
    assert np.array_equal(
        unpack_counts(pa.array([sorted_totals.packed()])), sorted_totals
    )
