"""Running totals and as-of lookups over ordered groups of any size.

A window partitioned by key sorts all of a key's rows in one task, and the data is skewed: a single
task name or table may account for a third of all rows. Each group is therefore split into ordered
slices. One window runs within each slice, and a second, over one aggregate row per slice, computes
the carry-over from preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.sources.storage import ensure_checkpoint_dir

# Slices derived from a global sort hold at most 2**16 rows.
SLICE_BITS = 16


def with_running_values(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    inclusive: bool = True,
    slices: Column | None = None,
) -> DataFrame:
    """Add running ``sums`` and the ``latest`` non-null values per key, under the given names.

    Keys must be non-null, and ``order_by`` must be unique within a key. The current row is included
    if ``inclusive``, and an empty sum is 0. ``slices`` is an expression that is non-decreasing in
    the sort order, such as a line number bucket. If omitted, slices are derived from a global sort.
    """
    sums, latest = sums or {}, latest or {}
    if slices is None:
        # Spark resamples a sort's range boundaries on each execution, so checkpoint the slice ids.
        ensure_checkpoint_dir(rows.sparkSession)
        slice_id = F.shiftright(F.monotonically_increasing_id(), SLICE_BITS)
        sliced = rows.sort(*keys, *order_by).withColumn("_slice", slice_id).checkpoint()
    else:
        sliced = rows.withColumn("_slice", slices)

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    slice_aggs, carry_exprs, result_exprs = [], {}, {}
    for name, value in sums.items():
        carry_col = f"_carried_{name}"
        slice_aggs.append(F.sum(value).alias(carry_col))
        carry_exprs[carry_col] = F.sum(carry_col).over(preceding_window)
        result_exprs[name] = F.zeroifnull(
            F.sum(value).over(slice_window)
        ) + F.zeroifnull(carry_col)
    for name, value in latest.items():
        carry_col = f"_carried_{name}"
        sort_key = F.when(value.isNotNull(), F.struct(*order_by))
        slice_aggs.append(F.max_by(value, sort_key).alias(carry_col))
        carry_exprs[carry_col] = F.last(carry_col, ignorenulls=True).over(
            preceding_window
        )
        result_exprs[name] = F.coalesce(
            F.last(value, ignorenulls=True).over(slice_window), carry_col
        )

    # Most keys fit in one slice and have no carry-over, so this side of the join stays small.
    carry_over = (
        sliced.groupBy(*keys, "_slice")
        .agg(*slice_aggs)
        .withColumns(carry_exprs)
        .dropna(how="all", subset=list(carry_exprs))
    )
    joined = sliced.join(carry_over, [*keys, "_slice"], "left")
    return joined.withColumns(result_exprs).drop("_slice", *carry_exprs)
