"""Test suffix array construction and search against a naive suffix sort."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rookwork.llm import suffixes

HYPOTHESIS_SETTINGS = settings(
    max_examples=120, deadline=None, database=None, derandomize=True
)
MOTIFS = st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=90).map(bytes)
REPETITIVE_BYTES = st.lists(
    st.tuples(MOTIFS, st.integers(1, 200)), min_size=1, max_size=4
).map(
    lambda parts: b"".join(
        (motif * repeat_count)[:400] for motif, repeat_count in parts
    )
)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % suffixes.PERIOD
        for a in suffixes.DIFFERENCE_COVER
        for b in suffixes.DIFFERENCE_COVER
    } == set(range(suffixes.PERIOD))


@HYPOTHESIS_SETTINGS
@given(REPETITIVE_BYTES, st.sampled_from([16, 100, 10_000]), st.integers(1, 3))
def test_concatenated_buckets_form_suffix_array(data, bucket_size, step):
    starts = np.arange(0, len(data), step)
    suffix_array = np.concatenate(
        list(suffixes.blockwise_suffix_array(data, starts, bucket_size))
    )
    assert suffix_array.tolist() == sorted(
        starts.tolist(), key=lambda start: data[start:]
    )


def test_buckets_stay_below_twice_target_size():
    data = np.random.default_rng(0).bytes(50_000)
    sizes = [
        len(bucket)
        for bucket in suffixes.blockwise_suffix_array(data, np.arange(len(data)), 2048)
    ]
    assert sum(sizes) == len(data) and max(sizes) < 2 * 2048


@HYPOTHESIS_SETTINGS
@given(REPETITIVE_BYTES, MOTIFS)
def test_binary_search_finds_every_occurrence(data, motif):
    symbols, pattern = [*data, 256], list(motif[:3])
    suffix_array = suffixes.build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    search_args = (
        np.array(symbols),
        suffix_array,
        np.array(pattern),
        np.array([0]),
        np.array([len(pattern)]),
    )
    matches = suffix_array[
        suffixes.bisect_suffix_array(*search_args)[0] : suffixes.bisect_suffix_array(
            *search_args, after=True
        )[0]
    ]
    assert sorted(matches) == [
        start
        for start in range(len(data))
        if symbols[start : start + len(pattern)] == pattern
    ]
