"""Skew-resistant running totals and other prefix scans over groups of any size.

A window partitioned by key sends all rows for a key to one task. To avoid that, each key is split into
blocks by the high bits of its integer order column. Every block is aggregated to one summary row, the
summaries are scanned recursively, and each block's prefix is prepended to its window as a carry-in row.
Regardless of skew, a window holds at most 2^14 input rows or 2^25 summaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, shiftright

from rookwork.functions.columns import (
    double_literal,
    sql_column_list,
    aliased_columns,
    quoted,
)
from rookwork.operators.relational import deduplicate_by_key

BLOCK_BITS = 14
_LEVEL_BITS = (BLOCK_BITS, 25)
_ROWS_PER_TASK = 250_000
# Large enough to divide out of a double without losing precision, and small enough that its cube is negligible.
_SMALLEST_WEIGHT = 1e-103


@dataclass(frozen=True)
class Scan:
    """An associative fold defined by SQL templates, where a partial aggregate can replace the rows it covers.

    `value` is the per-row input expression. In the templates, `{v}` is the scanned column, `{frame}` the
    window frame of the result, `{through}` the frame up to and including the current row, and `{last_by}`
    the aggregate that selects the last row in scan order. If `summary` is None, blocks are aggregated with `window`.

    A scan that needs more than one window expression defines intermediate terms in `steps` and `summary_steps`.
    These may also reference the window's partition columns, `{group}`, and its sort order, `{order}`.
    """

    value: str
    window: str
    summary: str | None
    result: str = "{v}"
    backward: bool = False
    exclusive: bool = False
    steps: Sequence[dict[str, str]] = ()
    summary_steps: Sequence[dict[str, str]] = ()

    def before(self) -> Scan:
        """Return a copy of this scan that excludes the current row."""
        return replace(self, exclusive=True)

    def from_end(self) -> Scan:
        """Return a copy of this scan that runs in reverse order."""
        return replace(self, backward=True)

    def then(self, template: str) -> Scan:
        """Return a copy of this scan with its result substituted for `{v}` in a SQL template."""
        return replace(self, result=template.replace("{v}", f"({self.result})"))


def total(value: str) -> Scan:
    """Return a scan for the running sum, which is 0 until the first non-null value."""
    return Scan(value, "sum({v}) OVER {frame}", "sum({v})", "coalesce({v}, 0)")


def highest(value: str) -> Scan:
    """Return a scan for the running maximum."""
    return Scan(value, "max({v}) OVER {frame}", "max({v})")


def last_non_null(value: str) -> Scan:
    """Return a scan that forward-fills the most recent non-null value."""
    return Scan(
        value,
        "last({v}, true) OVER {frame}",
        "{last_by}({v}, if({v} IS NULL, NULL, _order))",
    )


def lead(value: str) -> Scan:
    """Return a scan for the next row's value, like the SQL `lead` window function."""
    return (
        last_non_null(f"named_struct('held', {value})")
        .from_end()
        .before()
        .then("{v}.held")
    )


def lead_double(value: str) -> Scan:
    """Return a faster `lead` for doubles that are never NaN. Avoiding the struct allows hash aggregation of blocks."""
    fill_scan = last_non_null(f"coalesce({value}, double('nan'))")
    return fill_scan.from_end().before().then("nullif({v}, double('nan'))")


def clamped_counter(increment: str, lower_bound: str, start: str = "0") -> Scan:
    """Return a counter from `start` where each row adds `increment`, then clamps to `lower_bound` unless it is null.

    The fold is associative: a range of rows has the sum of their increments and the maximum of their lower
    bounds, each offset by the increments that follow it.
    """
    return Scan(
        f"named_struct('add', bigint({increment}), 'floor', bigint({lower_bound}))",
        """named_struct(
            'add', sum({v}.add) OVER {frame},
            'floor', sum({v}.add) OVER {frame} + max({v}.floor - sum({v}.add) OVER {through}) OVER {frame})""",
        None,
        f"greatest({start} + coalesce({{v}}.add, 0), {{v}}.floor)",
    )


def rows_since(condition: str) -> Scan:
    """Return a scan that counts the rows since `condition` was last true."""
    return clamped_counter("-1", f"if({condition}, 0, NULL)").then("-{v}")


def discounted(
    value: str,
    rate: float,
    until: str = "false",
    link: tuple[str, str] | None = None,
    length: str = "1",
) -> Scan:
    """Return a reverse scan for the discounted sum: `value` plus `rate` times the next row's result.

    The next row's result is taken as 0 on terminal rows: the last row and any row where `until` is true.
    With `link`, a non-terminal row also adds its own `link[0]` and the next row's `link[1]`, unless either is null.
    For pre-aggregated input, `length` is the number of rows that each row represents.

    The fold is associative: a range of rows has their discounted sum, and discounts later rows by `rate` to the power
    of its row count, unless it contains a terminal row. Between terminal rows, the result is a running sum of weighted
    values divided by the current row's weight. The sum restarts in a new chunk before the weights underflow, and only
    the previous three chunks are carried over.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"The discount rate must lie between 0 and 1, not {rate}.")
    chunk_size = (
        1
        if rate == 0
        else 2**62 if rate == 1 else max(1, int(math.log(_SMALLEST_WEIGHT, rate)))
    )
    rate_sql = double_literal(rate)
    chunk_decay = double_literal(rate**chunk_size)
    input_fields = {
        "rows": f"bigint({length})",
        "closed": until,
        "sum": f"double({value})",
    }
    window_fields = {"rows": "{depth}", "closed": "{closings} > 0", "sum": "{sum}"}
    window_terms = {
        "depth": "coalesce(sum({v}.rows) OVER {through}, 0)",
        "closings": "count_if({v}.closed) OVER {through}",
    }
    link_term = (
        f"coalesce(({{v}}.asks + {{offered}}) * pow({rate_sql}, {{v}}.rows - 1), 0)"
    )
    row_value = f"({{v}}.sum + {link_term})" if link else "{v}.sum"

    # A block summary needs only its first row's result, so distant values can safely underflow.
    forward_window = "PARTITION BY {group} ORDER BY _order"
    summary_terms = {
        "passed": f"sum({{v}}.rows) OVER ({forward_window} ROWS UNBOUNDED PRECEDING) - {{v}}.rows",
        "open": f"count_if({{v}}.closed) OVER ({forward_window} ROWS UNBOUNDED PRECEDING) = int({{v}}.closed)",
    }
    block_sum = f"sum(if({{open}}, {row_value} * pow({rate_sql}, {{passed}}), 0))"
    summary_fields = {
        "rows": "sum({v}.rows)",
        "closed": "bool_or({v}.closed)",
        "sum": block_sum,
    }
    if link:
        input_fields |= {
            "asks": f"if({until}, NULL, double({link[0]}))",
            "offers": f"double({link[1]})",
        }
        window_fields |= {
            "asks": "if({closings} > 0, NULL, {asks})",
            "offers": "{v}.offers",
        }
        window_terms["asks"] = "first({v}.asks) OVER {through}"
        window_terms["offered"] = (
            "lag({v}.offers) OVER (PARTITION BY {group} ORDER BY {order})"
        )
        summary_terms["offered"] = f"lead({{v}}.offers) OVER ({forward_window})"
        summary_fields["asks"] = (
            "if(bool_or({v}.closed), NULL, max_by({v}.asks, _order))"
        )
        summary_fields["offers"] = "min_by({v}.offers, _order)"

    segment_partition = "PARTITION BY {group}, {closings}"
    # Identify the previous three chunks by index modulo 3 so that their sums can share one window frame.
    carry_window = f"({segment_partition} ORDER BY {{chunk}} RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING)"
    decays = f"array(1D, {chunk_decay}, {chunk_decay} * {chunk_decay})"
    carry_in = " + ".join(
        f"{decays}[int(({{chunk}} + {2 - remainder}) % 3)]"
        f" * coalesce(sum(if({{chunk}} % 3 = {remainder}, {{term}}, 0)) OVER {carry_window}, 0)"
        for remainder in range(3)
    )
    weight = f"pow({rate_sql}, {chunk_size - 1} - {{depth}} % {chunk_size})"
    chunk_sum = f"sum({{term}}) OVER ({segment_partition}, {{chunk}} ORDER BY {{order}} ROWS UNBOUNDED PRECEDING)"
    steps = (
        window_terms,
        {
            "chunk": f"{{depth}} div {chunk_size}",
            "weight": weight,
            "term": f"({row_value}) * {weight}",
        },
        {
            "sum": f"{chunk_sum} / {{weight}} + ({carry_in}) * ({chunk_decay} / {{weight}})"
        },
    )
    templates = map(_struct_sql, (input_fields, window_fields, summary_fields))
    return Scan(
        *templates, "{v}.sum", backward=True, steps=steps, summary_steps=[summary_terms]
    )


def with_scans(
    rows: DataFrame, key: Sequence[str], order: str, dense: bool = False, **scans: Scan
) -> DataFrame:
    """Add one column per scan, partitioned by `key` and sorted by `order`, an integer column unique within each key.

    Set `dense` if `order` has no gaps: blocks are then full, so one level of summaries is enough.
    """
    return _finalize_scans(
        _run_block_scan(
            rows, list(key), order, scans, _LEVEL_BITS[: 1 if dense else None]
        ),
        scans,
    )


def with_scans_deduplicated(
    rows: DataFrame, key: Sequence[str], order: str, **scans: Scan
) -> DataFrame:
    """Like `with_scans`, but tuned for wide rows and deduplicated on `key` and `order`.

    Each task sorts its rows several times, so the input is counted first and repartitioned to keep those sorts small.
    Only duplicates can make a block too large for one task; in that case they are dropped map-side beforehand.
    """
    block_sizes = rows.groupBy(*key, shiftright(quoted(order), BLOCK_BITS)).agg(
        count("*").alias("_size")
    )
    size_exprs = (
        f"coalesce(sum(least(_size, {_ROWS_PER_TASK})), 0)",
        "coalesce(max(_size), 0)",
    )
    n_rows, max_block_size = block_sizes.selectExpr(*size_exprs).first()
    if max_block_size > _ROWS_PER_TASK:
        rows = deduplicate_by_key(rows, [*key, order])
    n_tasks = max(
        math.ceil(n_rows / _ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return _finalize_scans(
        _run_block_scan(rows, list(key), order, scans, _LEVEL_BITS, n_tasks=n_tasks),
        scans,
    )


def scan_across_blocks(
    summaries: DataFrame, key: Sequence[str], block: str, **scans: Scan
) -> DataFrame:
    """Like `with_scans`, but over per-block summaries. `block` is the order column shifted right by `BLOCK_BITS`."""
    return _finalize_scans(
        _run_block_scan(summaries, list(key), block, scans, _LEVEL_BITS[1:]), scans
    )


def trailing_mean(
    rows: DataFrame,
    key: Sequence[str],
    position: str,
    value: str,
    length: int,
    name: str,
) -> DataFrame:
    """Add the moving average of `value` over the current row and up to `length - 1` preceding rows.

    `position` must have no gaps. Each block's last rows are replicated into the next, so blocks average independently.
    """
    block_size = max(2**BLOCK_BITS, length)
    position_sql = quoted(position)
    block_expr = f"explode(sequence({position_sql} div {block_size}, ({position_sql} + {length - 1}) div {block_size})) AS _block"
    window = f"PARTITION BY {sql_column_list(key)}, _block ORDER BY {position_sql} ROWS {length - 1} PRECEDING"
    averaged = rows.selectExpr("*", block_expr).selectExpr(
        "*", f"avg({quoted(value)}) OVER ({window}) AS {quoted(name)}"
    )
    return averaged.where(f"_block = {position_sql} div {block_size}").drop("_block")


def with_discounted_sum(
    rows: DataFrame,
    key: Sequence[str],
    position: str,
    value: str,
    rate: float,
    name: str,
) -> DataFrame:
    """Add a column of `value` plus `rate` times the next row's result. `position` must have no gaps within a key."""
    return with_scans(
        rows, key, position, dense=True, **{name: discounted(quoted(value), rate)}
    )


def _finalize_scans(scanned: DataFrame, scans: dict[str, Scan]) -> DataFrame:
    return scanned.withColumns(
        {name: expr(scan.result.format(v=quoted(name))) for name, scan in scans.items()}
    )


def _run_block_scan(
    rows: DataFrame,
    key: list[str],
    order: str,
    scans: dict[str, Scan],
    level_bits: Sequence[int],
    depth: int = 0,
    n_tasks: int | None = None,
) -> DataFrame:
    """Run the scans recursively by block. With `n_tasks`, repartition into that many tasks and deduplicate."""
    if depth == len(level_bits):
        return _scan_within_groups(
            rows.withColumnRenamed(order, "_order"), key, scans
        ).withColumnRenamed("_order", order)
    block = f"_block_{depth}"
    has_steps = any(scan.steps for scan in scans.values())
    blocked = rows.selectExpr(
        "*", f"shiftright({quoted(order)}, {level_bits[depth]}) AS {block}"
    )
    if n_tasks:
        blocked = deduplicate_by_key(
            blocked.repartition(n_tasks, *key, block), [*key, block, order]
        )
    elif has_steps or depth and any(scan.summary is None for scan in scans.values()):
        # Repartition up front so that the summaries and the result reuse one shuffle.
        blocked = blocked.repartition(*key, block)
    if depth == 0:
        blocked = blocked.select(
            "*", *aliased_columns(**{name: scan.value for name, scan in scans.items()})
        )
    blocked = blocked.withColumnRenamed(order, "_order")
    summaries = _aggregate_blocks(blocked, [*key, block], scans)
    carry_in = _run_block_scan(
        summaries,
        key,
        block,
        {name: scan.before() for name, scan in scans.items()},
        level_bits,
        depth + 1,
    )
    if n_tasks:
        carry_in = carry_in.repartition(n_tasks, *key, block)
    elif has_steps:
        carry_in = carry_in.repartition(*key, block)
    # Carry-in rows have a null `_order`, so they sort first in their block in either scan direction.
    combined = blocked.unionByName(carry_in, allowMissingColumns=True)
    scanned = _scan_within_groups(combined, [*key, block], scans).where(
        "_order IS NOT NULL"
    )
    return scanned.drop(block).withColumnRenamed("_order", order)


def _scan_within_groups(
    rows: DataFrame, group: list[str], scans: dict[str, Scan]
) -> DataFrame:
    columns = {name: quoted(name) for name in rows.columns}
    for name, scan in scans.items():
        order = f"_order {'DESC' if scan.backward else 'ASC'} NULLS FIRST"
        window_spec = f"PARTITION BY {sql_column_list(group)} ORDER BY {order}"
        inclusive_frame = f"({window_spec} ROWS UNBOUNDED PRECEDING)"
        frame = (
            f"({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
            if scan.exclusive
            else inclusive_frame
        )
        window_terms = {
            "frame": frame,
            "through": inclusive_frame,
            "group": sql_column_list(group),
            "order": order,
        }
        rows, terms = _with_scan_terms(rows, name, scan.steps, **window_terms)
        window_expr = scan.window.format(**terms)
        window_expr = (
            f"lag({window_expr}) OVER ({window_spec})"
            if scan.steps and scan.exclusive
            else window_expr
        )
        columns[name] = f"{window_expr} AS {quoted(name)}"
    return rows.selectExpr(*columns.values())


def _aggregate_blocks(
    rows: DataFrame, group: list[str], scans: dict[str, Scan]
) -> DataFrame:
    if window_scans := {
        name: replace(scan, exclusive=False)
        for name, scan in scans.items()
        if scan.summary is None
    }:
        rows = _scan_within_groups(rows, group, window_scans)
    summary_exprs = {}
    for name, scan in scans.items():
        last_by = "min_by" if scan.backward else "max_by"
        rows, terms = _with_scan_terms(
            rows,
            name,
            scan.summary_steps,
            group=sql_column_list(group),
            last_by=last_by,
        )
        summary_exprs[name] = (scan.summary or "{last_by}({v}, _order)").format(**terms)
    return rows.groupBy(*group).agg(*aliased_columns(**summary_exprs))


def _with_scan_terms(
    rows: DataFrame, name: str, steps: Sequence[dict[str, str]], **terms: str
) -> tuple[DataFrame, dict]:
    """Add a column for each term in `steps`; return the DataFrame and the substitutions for the scan's templates."""
    terms["v"] = quoted(name)
    for step in steps:
        aliases = {term: quoted(f"_{term}_of_{name}") for term in step}
        rows = rows.selectExpr(
            "*",
            *(
                f"{sql.format(**terms)} AS {aliases[term]}"
                for term, sql in step.items()
            ),
        )
        terms |= aliases
    return rows, terms


def _struct_sql(fields: dict[str, str]) -> str:
    return (
        "struct("
        + ", ".join(f"{sql} AS {quoted(name)}" for name, sql in fields.items())
        + ")"
    )
