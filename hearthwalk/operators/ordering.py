"""Order-dependent operations that avoid processing a large group or table in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from hearthwalk.sources.scratch import stage, stage_and_measure

Order = Sequence[Column | str]

_MIN_SLICE_ROWS = 30_000
_SAMPLES_PER_SLICE = 60


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Map-side aggregation means that each task shuffles only one row per key. The remaining
    columns break ties, so the result is independent of row order.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows for each key, with a 1-based rank in ``rank_col``.

    Spark also applies the ``row_number`` limit before the shuffle (``WindowGroupLimit``), so each
    map task shuffles at most ``k`` rows per key, regardless of skew.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        col(rank_col) <= k
    )


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a global 1-based row number as ``output_col``, using a single shuffle.

    Rows are numbered within sorted range partitions, then offset by the row count of all earlier
    partitions. The offset table has one row per partition, regardless of data size.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced = stage(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = (
        sliced.groupBy("_slice")
        .agg(count("*").alias("rows"), F.max("_serial").alias("last_serial"))
        .select(
            "_slice", (F.sum("rows").over(window) - col("last_serial")).alias("_shift")
        )
    )
    row_number = col("_serial") + col("_shift")
    return sliced.join(broadcast(offsets), "_slice").select(
        *df.columns, row_number.alias(output_col)
    )


def running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, including the current row.

    ``order_by`` is ascending with nulls first; negate a numeric column to sort descending.
    ``value`` must not be null. If ``keys`` is empty, the sum runs over the whole table.
    """
    return _running(
        df,
        keys,
        order_by,
        value,
        output_col,
        F.sum,
        lambda local_sum, carry: local_sum + coalesce(carry, lit(0)),
    )


def running_max(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the cumulative maximum of ``value`` per key, ignoring nulls."""
    return _running(df, keys, order_by, value, output_col, F.max, greatest)


def collect_pages(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, page_size: int
) -> DataFrame:
    """Collect each key's ordered values into pages of ``page_size``: (keys..., page, values)."""
    numbered = running_sum(df, keys, order_by, lit(1), "_place")
    sorted_entries = sort_array(collect_list(struct("_place", value.alias("value"))))
    page = expr(f"(_place - 1) div {page_size} AS page")
    return numbered.groupBy(*keys, page).agg(sorted_entries["value"].alias("values"))


def collect_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    page_size: int = 10_000,
) -> DataFrame:
    """Collect each key's ordered values into a single row: (keys..., values).

    A large group is sorted across many tasks; the final task only concatenates the sorted pages.
    """
    pages = collect_pages(df, keys, order_by, value, page_size)
    sorted_pages = sort_array(collect_list(struct("page", "values")))
    return pages.groupBy(*keys).agg(flatten(sorted_pages["values"]).alias("values"))


def _running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate over balanced range partitions (slices), shuffling rows once.

    Range bounds are sampled from (keys, order_by), so a large group spans several slices, each
    with its own window. Only groups at a boundary continue into another slice, so there are at
    most two carry-over rows per slice, which are safe to broadcast.
    """
    staged, stats = stage_and_measure(
        df.withColumns({"_value": value, "_serial": monotonically_increasing_id()}),
        rows=count("*"),
    )
    num_slices = _slice_count(df.sparkSession, stats["rows"])
    window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_agg = agg_fn("_value").over(window.partitionBy("_slice", *keys))
    if num_slices == 1:
        single_partition = staged.coalesce(1).withColumn("_slice", spark_partition_id())
        return single_partition.select(*df.columns, local_agg.alias(output_col))

    # The unique row id allows a boundary to fall between otherwise equal rows.
    sort_key = struct(*keys, *order_by, "_serial")
    bounds = _sample_range_bounds(staged, sort_key, stats["rows"], num_slices)
    sliced = staged.withColumn(
        "_slice", _find_slice_index(bounds, sort_key, num_slices)
    )
    group = is_boundary_group = lit(True)
    if keys:
        group = struct(*keys)
        slice_bounds = get(bounds, col("_slice") - 1), get(bounds, "_slice")
        is_boundary_group = group.isin(
            [struct(*(bound[key].alias(key) for key in keys)) for bound in slice_bounds]
        )
    preceding_slices = (
        Window.partitionBy("_group")
        .orderBy("_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = (
        sliced.groupBy(
            col("_slice").alias("_at"), when(is_boundary_group, group).alias("_group")
        )
        .agg(agg_fn("_value").alias("_total"))
        .withColumn("_carry", agg_fn("_total").over(preceding_slices))
    )
    # Plain equality would make Spark add a not-null filter that recomputes every row's slice.
    join_condition = col("_at").eqNullSafe(col("_slice")) & col("_group").eqNullSafe(
        group
    )
    return (
        sliced.repartitionById(num_slices, "_slice")
        .withColumn(output_col, local_agg)
        .join(broadcast(carries), join_condition, "left")
        .select(
            *df.columns, combine_fn(col(output_col), col("_carry")).alias(output_col)
        )
    )


def _slice_count(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, reduced for small inputs that AQE would coalesce."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    coalesce_enabled = (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    )
    return max(
        1,
        min(
            partitions, row_count // _MIN_SLICE_ROWS if coalesce_enabled else row_count
        ),
    )


def _sample_range_bounds(
    df: DataFrame, sort_key: Column, row_count: int, num_slices: int
) -> Column:
    """Return a constant array of ``sort_key`` lower bounds for every slice except the first."""
    sample_interval = max(1, row_count // (_SAMPLES_PER_SLICE * num_slices))
    sample = df.filter(xxhash64("_serial") % sample_interval == 0).agg(
        sort_array(collect_list(sort_key)).alias("sample")
    )
    nth_bound = f"sample[int(n * size(sample) div {num_slices})]"
    bounds = sample.selectExpr(
        f"transform(sequence(1L, {num_slices - 1}), n -> {nth_bound}) AS cuts"
    )
    bounds_json = bounds.select(to_json("cuts")).first()[0]
    return sort_array(from_json(lit(bounds_json), bounds.schema["cuts"].dataType))


def _find_slice_index(bounds: Column, sort_key: Column, num_slices: int) -> Column:
    """Count the sorted ``bounds`` less than or equal to ``sort_key``, using binary search."""
    steps = lit([2**power for power in reversed(range((num_slices - 1).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= sort_key, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)
