"""Helpers for date-partitioned tables, where rewriting a day overwrites only that partition."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from hearthwalk.sources import files


def overwrite_day_partition(
    rows: DataFrame,
    table: str,
    date_col: str,
    day: date,
    file_format: str = "parquet",
    **options,
) -> None:
    """Overwrite the partition for ``day`` with ``rows``."""
    writer = rows.drop(date_col).write.format(file_format).options(**options)
    writer.mode("overwrite").save(day_partition_path(table, date_col, day))


def overwrite_day_partitions(
    rows: DataFrame,
    table: str,
    date_col: str,
    days: Collection[date],
    file_format: str = "parquet",
    tally: str | None = None,
    **options,
) -> dict[date, int]:
    """Overwrite the partitions for ``days`` with ``rows`` in a single pass over the data.

    Multi-day writes are rebalanced to produce reasonably sized files and split skewed days across
    tasks. Dynamic partition overwrite skips days with no rows, so those are truncated afterwards.
    The integer column named by ``tally`` is not written; its per-day sum is returned instead.
    """
    observation = Observation()
    rebalanced_df = rows.hint("rebalance", date_col) if len(days) > 1 else rows
    day_by_metric = {day.isoformat(): day for day in days} if tally else {}
    sum_exprs = [
        F.sum(when(col(date_col) == day, col(tally))).alias(metric)
        for metric, day in day_by_metric.items()
    ]
    # Observe after the last shuffle so that task retries do not double-count rows.
    observed_df = rebalanced_df.observe(
        observation, collect_set(date_col).alias("days"), *sum_exprs
    )
    output_df = observed_df.drop(tally) if tally else observed_df
    writer = output_df.write.format(file_format).options(
        partitionOverwriteMode="dynamic", **options
    )
    writer.partitionBy(date_col).mode("overwrite").save(table)
    empty_df = rows.select(*output_df.columns).limit(0)
    for day in set(days) - set(observation.get["days"]):
        if files.exists(rows.sparkSession, day_partition_path(table, date_col, day)):
            overwrite_day_partition(
                empty_df, table, date_col, day, file_format, **options
            )
    return {day: observation.get[metric] or 0 for metric, day in day_by_metric.items()}


def day_partition_path(table: str, date_col: str, day: date) -> str:
    """Return the path of the partition for ``day`` in ``table``."""
    return f"{table}/{date_col}={day.isoformat()}"


def collect_distinct_days(rows: DataFrame, date_col: str) -> list[date]:
    """Return the sorted distinct dates in ``date_col``. One value per day is safe to collect."""
    return sorted(row[date_col] for row in rows.select(date_col).distinct().collect())
