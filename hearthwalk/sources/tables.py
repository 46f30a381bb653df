"""Readers for the input tables, with declared schemas and optional date range filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hearthwalk.config import DateRange
from hearthwalk.sources import schemas

CATALOG_NAMES = ("main", "partner")


@dataclass(frozen=True)
class Tables:
    """Reads each table from ``folder/NAME.parquet``, unless ``locations`` overrides its path.

    A table may be one file or a folder. If it is partitioned by its date column, a date range
    prunes whole partitions; otherwise the range is pushed down to the Parquet row groups.
    """

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the storage path of the table ``name``."""
        return self.locations.get(name, f"{self.folder}/{name}.parquet")

    def sessions(
        self, date_range: DateRange | None = None, schema: StructType = schemas.SESSIONS
    ) -> DataFrame:
        """Read the web analytics export: one row per visit, with nested hits."""
        return _filter_by_days(
            self._read("web_sessions", schema), "session_date", date_range
        )

    def snapshots(self, date_range: DateRange | None = None) -> DataFrame:
        """Read both catalogs' daily snapshots: (catalog_name, snapshot_date, item_id, country)."""
        main, partner = (
            self._read(f"catalog_{name}", schemas.CATALOG).select(
                lit(name).alias("catalog_name"),
                "snapshot_date",
                col("property_code").alias("item_id"),
                "country",
            )
            for name in CATALOG_NAMES
        )
        return _filter_by_days(main.unionByName(partner), "snapshot_date", date_range)

    def audience(self) -> DataFrame:
        """Read the clients who should receive a list: (client_id, last_date)."""
        return self._read("push_audience", schemas.AUDIENCE)

    def propensity_feed(self) -> DataFrame:
        """Read booking probabilities from an external model: (client_id, item_id, prediction)."""
        feed = self._read("propensity_feed", schemas.PROPENSITY_FEED)
        return feed.withColumnRenamed("product_id", "item_id")

    def pushed_lists(self, date_range: DateRange | None = None) -> DataFrame:
        """Read the legacy archive of delivered lists: (client_id, list_text, list_date)."""
        return _filter_by_days(
            self._read("pushed_lists", schemas.PUSHED_LISTS), "list_date", date_range
        )

    def inbox_lines(self) -> DataFrame:
        """Read the raw lines of audience and prediction files: (file_name, line_no, line_text)."""
        return self._read("inbox_lines", schemas.INBOX_LINES)

    def model_nodes(self) -> DataFrame:
        """Read the supplied booking model, one row per tree node."""
        return self._read("model_nodes", schemas.MODEL_NODES)

    def events(self) -> DataFrame:
        """Read the flat event log with UTC timestamps, for sites without a session export."""
        return self._read("events", schemas.EVENTS)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from one or more literal rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.table(dict(zip(struct_type.names, zip(*rows)))), struct_type
    )


def _filter_by_days(
    df: DataFrame, date_column: str, date_range: DateRange | None
) -> DataFrame:
    return df if date_range is None else df.filter(date_range.covers(date_column))
