"""Column expressions for finding, merging, formatting and removing text spans.

A span is a struct whose first fields are `start` and `end`, a zero-based, half-open range. These expressions never
rescan the text for each span, so they stay efficient on long texts with many spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    floor,
    get,
    greatest,
    least,
    left,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

CONTEXT_CHARS = 40
_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside array functions, Spark would re-evaluate it on each use."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an array of non-negative integers, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda initial: aggregate(
            sequence(lit(0), _floor_log2(F.size(initial) + 1)), initial, scan_step
        ),
    )


def valid_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def matches(text: Column, pattern: str, is_valid: Callable[[Column], Column]) -> Column:
    """Return the leftmost non-overlapping regex matches that pass `is_valid`, as code point spans.

    Each span includes up to `CONTEXT_CHARS` characters `before` and `after` it, which may contain other matches.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def prepend(context: Column, gap_index: Column) -> Column:
            return right(
                concat_ws("", get(values, gap_index - 1), gaps[gap_index], context),
                lit(CONTEXT_CHARS),
            )

        def append(context: Column, gap_index: Column) -> Column:
            return left(
                concat_ws("", context, gaps[gap_index], get(values, gap_index)),
                lit(CONTEXT_CHARS),
            )

        def build_span(end: Column, i: Column) -> Column:
            before = _expand_context(
                sequence(i, greatest(i - CONTEXT_CHARS, lit(0))), prepend
            )
            after = _expand_context(
                sequence(i + 1, least(i + CONTEXT_CHARS, F.size(values))), append
            )
            fields = {
                "start": end - F.length(values[i]),
                "end": end,
                "before": before,
                "after": after,
            }
            return when(
                is_valid(values[i]),
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        segment_lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return array_compact(
            transform(prefix_scan(segment_lengths, operator.add), build_span)
        )

    def locate_matches(values: Column) -> Column:
        return let(
            when(F.size(values) > 0, split(text, pattern, -1)),
            lambda gaps: build_spans(values, gaps),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def make_finding(span: Column, kind: str, score: Column) -> Column:
    """Build a finding: a span labelled with a `kind` and a `score` between 0 and 1."""
    fields = {
        "start": span["start"],
        "end": span["end"],
        "kind": lit(kind),
        "score": score.cast("double"),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def combine_findings(findings_by_kind: Sequence[Column]) -> Column:
    """Concatenate arrays of findings and sort by start, breaking ties by the order of the input arrays."""

    def add_sort_keys(findings: Column, rank: int) -> Column:
        def to_entry(finding: Column) -> Column:
            return struct(
                finding["start"].alias("start"),
                lit(rank).alias("rank"),
                finding.alias("found"),
            )

        return transform(findings, to_entry)

    return sort_array(
        concat(
            *(
                add_sort_keys(findings, rank)
                for rank, findings in enumerate(findings_by_kind)
            )
        )
    )["found"]


def filter_by_kind(findings: Column, kinds: Sequence[str]) -> Column:
    """Keep only the findings of the given kinds."""
    return F.filter(findings, lambda finding: finding["kind"].isin(*kinds))


def listing(findings: Column) -> Column:
    """Format findings as the string `kind:start:end,kind:start:end`."""
    return array_join(
        transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        ),
        ",",
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, which must be sorted by start. Other fields come from each run's first span."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        start_markers = transform(
            sorted_spans,
            lambda span, i: when((i == 0) | (span["start"] > get(max_ends, i - 1)), i),
        )

        def merge_runs(run_starts: Column) -> Column:
            def merge_run(run_start: Column, i: Column) -> Column:
                next_run_start = coalesce(get(run_starts, i + 1), F.size(sorted_spans))
                return sorted_spans[run_start].withField(
                    "end", max_ends[next_run_start - 1]
                )

            return transform(run_starts, merge_run)

        return let(array_compact(start_markers), merge_runs)

    return let(
        spans,
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )


def total_length(spans: Column) -> Column:
    """Sum the lengths of already merged spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Remove already merged byte spans from the text and return the remainder as binary."""

    def concat_gaps(data: Column) -> Column:
        parts = _map_gaps(
            spans,
            F.length(data),
            lambda start, size: substr(data, start + 1, size).cast("string"),
        )
        return array_join(parts, "").cast("binary")

    return let(text.cast("binary"), concat_gaps)


def redact_findings(text: Column, findings: Column) -> Column:
    """Replace each run of overlapping or adjacent findings with a placeholder for the first one's kind, e.g. `[EMAIL]`."""

    def redact(utf32_text: Column, spans: Column) -> Column:
        def decode_slice(start: Column, size: Column) -> Column:
            return decode(
                concat(lit(_UTF32_BOM), substr(utf32_text, 4 * start + 1, 4 * size)),
                "UTF-32",
            )

        placeholders = transform(
            spans, lambda span: concat(lit("["), upper(span["kind"]), lit("]"))
        )
        gaps = _map_gaps(spans, shiftright(F.length(utf32_text), 2), decode_slice)
        return array_join(
            zip_with(
                gaps,
                placeholders,
                lambda gap, placeholder: concat_ws("", gap, placeholder),
            ),
            "",
        )

    # UTF-32 uses four bytes per code point, so spans can be sliced by offset without scanning from the start.
    utf32_text = encode(make_valid_utf8(text), "UTF-32")
    redacted = let(
        utf32_text,
        lambda data: let(merge_spans(findings), lambda spans: redact(data, spans)),
    )
    return when(F.size(findings) > 0, redacted).otherwise(text)


def _expand_context(
    gap_indices: Column, extend: Callable[[Column, Column], Column]
) -> Column:
    """Build a context string by applying `extend` to each gap index until it has `CONTEXT_CHARS` characters."""

    def extend_if_short(context: Column, gap_index: Column) -> Column:
        return when(
            F.length(context) < CONTEXT_CHARS, extend(context, gap_index)
        ).otherwise(context)

    return aggregate(gap_indices, lit(""), extend_if_short)


def _map_gaps(
    spans: Column, length: Column, read_slice: Callable[[Column, Column], Column]
) -> Column:
    """Apply `read_slice(start, size)` to the gaps before, between and after the merged spans."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length))
    return zip_with(starts, ends, lambda start, end: read_slice(start, end - start))


def _floor_log2(number: Column) -> Column:
    return floor(log2(number)).cast("int")
