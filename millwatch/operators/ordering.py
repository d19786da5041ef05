"""Order-dependent computations that never put a whole table, or a whole device, in one task.

They all follow the same pattern: split the ordered rows into blocks, process each block in
parallel, and then merge results across block boundaries using one or two rows per block.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from millwatch.functions.literals import numbers
from millwatch.functions.times import add_seconds
from millwatch.operators.frames import aggregate, derive
from millwatch.storage.scratch import checkpoint_dataframe

# The lower 33 bits of a monotonically increasing id hold the row index within the partition.
ROW_INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def sort_with_salt(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort with the input partition id as a salt, so duplicate sort keys spread across tasks."""
    return (
        derive(df, read_by="spark_partition_id()")
        .orderBy(*order, "read_by")
        .drop("read_by")
    )


def sorted_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort into slices, adding the zero-based partition id `slice` and row index `place`.

    There is at most one slice per shuffle partition, and slices are evenly sized regardless of
    skew. Their boundaries are sampled, so the result is checkpointed to keep them stable for all
    downstream steps.
    """
    sorted_df = sort_with_salt(df, order)
    return checkpoint_dataframe(
        derive(sorted_df, slice="spark_partition_id()", place=ROW_INDEX_IN_PARTITION)
    )


def compute_slice_offsets(slice_sizes: dict[int, int]) -> list[int]:
    """Return the row offset of each slice: the total row count of all preceding slices."""
    sizes = (slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0)))
    return list(accumulate(sizes, initial=0))


def add_global_row_number(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `position`, a one-based global row number in the given sort order."""
    sliced_df = sorted_slices(df, order)
    offsets = compute_slice_offsets(dict(sliced_df.groupBy("slice").count().collect()))
    return derive(sliced_df, position=f"{numbers(offsets)}[slice] + place + 1").drop(
        "slice", "place"
    )


def add_preceding_aggregate(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str, value: str
) -> DataFrame:
    """Add `earlier`: the `sum`, `max` or `last` of `value` over the preceding rows of each key.

    The result is null for the first row of a key. Keys and values must not be null.
    """
    sliced_df = sorted_slices(df, [*keys, *order])
    partial_expr = (
        f"max_by({value}, place)" if agg_func == "last" else f"{agg_func}({value})"
    )

    def preceding_agg_sql(
        column: str, partition_cols: Sequence[str], order_col: str
    ) -> str:
        return f"""{agg_func}({column}) OVER (PARTITION BY {", ".join(partition_cols)} ORDER BY {order_col}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

    partials_df = aggregate(sliced_df, [*keys, "slice"], carried=partial_expr)
    prefix_df = derive(partials_df, carried=preceding_agg_sql("carried", keys, "slice"))
    within_slice_df = derive(
        sliced_df, earlier=preceding_agg_sql(value, [*keys, "slice"], "place")
    )
    merge_exprs = {
        "sum": "earlier + carried",
        "max": "greatest(earlier, carried)",
        "last": "earlier",
    }
    combined_expr = f"coalesce({merge_exprs[agg_func]}, earlier, carried)"
    joined_df = within_slice_df.join(prefix_df, [*keys, "slice"])
    return derive(joined_df, earlier=combined_expr).drop("slice", "place", "carried")


@dataclass(frozen=True)
class Sessionizer:
    """Merges time intervals (rows with `first_ts` and `last_ts`) into maximal contiguous runs.

    Consecutive intervals with the same `keys` belong to one run if they are at most `gap_seconds`
    apart and have equal `labels`. Each run sums the `totals` of its intervals, takes `tie_breaks`
    from its first interval, and stores the start of the next run in `next_ts`.
    """

    keys: Sequence[str]
    gap_seconds: int
    labels: Sequence[str] = ()
    totals: Sequence[str] = ()
    tie_breaks: Sequence[str] = ()

    def find(
        self, intervals_df: DataFrame, block: str, keep: str = "true"
    ) -> DataFrame:
        """Return runs matching `keep`. The `block` expression must not decrease in sort order."""
        return self.across_blocks(self.within_blocks(intervals_df, block), keep)

    def within_blocks(self, intervals_df: DataFrame, block: str) -> DataFrame:
        """Return partial runs, split at block boundaries and numbered from 1 within each block."""
        blocked_df = derive(intervals_df, block=block, next_ts="timestamp(NULL)")
        return self._merge(blocked_df, "block", ["first_ts", *self.tie_breaks], "true")

    def across_blocks(
        self, partial_runs_df: DataFrame, keep: str = "true"
    ) -> DataFrame:
        """Merge partial runs across blocks. Only the first and last run of a block can merge."""
        at_boundary = "run = 1 OR next_ts IS NULL"
        candidates_df = partial_runs_df.where(f"{at_boundary} OR ({keep})")
        grouped_df = derive(
            candidates_df, inner_block=f"if({at_boundary}, NULL, block)"
        )
        crosses_boundary = "block <> lag(block) OVER ({window})"
        runs_df = self._merge(
            grouped_df, "inner_block", ["block", "run"], crosses_boundary
        )
        return runs_df.where(keep).drop("inner_block", "run")

    def _merge(
        self, df: DataFrame, group_col: str, order: list[str], can_merge: str
    ) -> DataFrame:
        partition_cols = [*self.keys, group_col]
        window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order)}"
        prev_max_ts = f"max(last_ts) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        same_run_conditions = [
            can_merge.format(window=window),
            f"first_ts <= {add_seconds(prev_max_ts, self.gap_seconds)}",
            *(f"{label} = lag({label}) OVER ({window})" for label in self.labels),
        ]
        flagged_df = derive(
            df,
            opens=f"({' AND '.join(same_run_conditions)}) IS NOT TRUE",
            next_ts=f"coalesce(next_ts, lead(first_ts) OVER ({window}))",
        )
        return aggregate(
            derive(
                flagged_df,
                run=f"count_if(opens) OVER ({window} ROWS UNBOUNDED PRECEDING)",
            ),
            [*partition_cols, "run", *self.labels],
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
            next_ts="CASE WHEN count(next_ts) = count(*) THEN max(next_ts) END",
            **{name: f"sum({name})" for name in self.totals},
            **{
                name: f"max(CASE WHEN opens THEN {name} END)"
                for name in self.tie_breaks
            },
        )
