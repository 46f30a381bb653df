"""Streaming jobs over deduplicated clicks: the click log, country interest and trending items."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter

from hearthwalk.config import RunConfig
from hearthwalk.functions.timing import SECONDS_PER_DAY
from hearthwalk.operators import affinity
from hearthwalk.operators.catalog import attach_country
from hearthwalk.operators.clickstream import CLICK_KEY, distinct_clicks
from hearthwalk.operators.joins import fits_broadcast
from hearthwalk.operators.ordering import top_k
from hearthwalk.sources.merge_table import MergeTable
from hearthwalk.sources.scratch import stage_and_measure
from hearthwalk.streaming.base import StreamJob, MergeStreamJob

_ROW_OVERHEAD_BYTES = 128
_CATALOG_COPIES = 32


class ClickLog(StreamJob):
    """Appends each distinct click to a Parquet table, once per country of the clicked item."""

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame) -> None:
        super().__init__(spark, folder)
        row_bytes = (
            octet_length("item_id") + octet_length("country") + _ROW_OVERHEAD_BYTES
        )
        self._catalog, metrics = stage_and_measure(catalog, size=F.sum(row_bytes))
        self._catalog_is_small = fits_broadcast(catalog, metrics["size"] or 0)

    def read(self) -> DataFrame:
        """Return the click log: (client_id, hit_sec, item_id, country)."""
        schema = "client_id string, hit_sec bigint, item_id string, country string"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/clicks")

    def _writer(self, sessions: DataFrame) -> DataStreamWriter:
        clicks = self._with_country(distinct_clicks(sessions)).select(
            *CLICK_KEY, "country"
        )
        return clicks.writeStream.format("parquet").option(
            "path", f"{self.folder}/clicks"
        )

    def _with_country(self, clicks: DataFrame) -> DataFrame:
        """Add ``country`` with a broadcast join, or a salted join if the catalog is too large.

        Stateful streams have no adaptive execution, so skew from hot items is handled manually.
        """
        if self._catalog_is_small:
            return clicks.join(broadcast(self._catalog), "item_id")
        salted = clicks.withColumn(
            "salt", pmod(F.hash(*CLICK_KEY), lit(_CATALOG_COPIES))
        )
        salt_values = explode(sequence(lit(0), lit(_CATALOG_COPIES - 1)))
        return salted.join(
            self._catalog.withColumn("salt", salt_values), ["item_id", "salt"]
        )


class CountryInterest(MergeStreamJob):
    """Maintains time-decayed click counts per client and country."""

    _KEYS = ("client_id", "country")

    def __init__(
        self, spark: SparkSession, folder: str, catalog: DataFrame, config: RunConfig
    ) -> None:
        super().__init__(spark, folder)
        self._catalog = catalog
        self._config = config
        self._sums = MergeTable(
            spark,
            f"{folder}/sums",
            f"client_id string, country string, {affinity.DECAY_SUM_COLUMNS}",
            partial(affinity.add_decay_sums, keys=self._KEYS),
        )

    def read(self) -> DataFrame:
        """Return each client's top country: (client_id, country, affinity, click_count)."""
        by_country = affinity.affinity_from_sums(
            self._sums.read(), self._KEYS, self._config
        )
        return affinity.dominant_country(by_country).select(
            *self._KEYS, "affinity", "click_count"
        )

    def _changes(self, sessions: DataFrame) -> DataFrame:
        return distinct_clicks(sessions)

    def _apply(self, changes: DataFrame, label: str) -> None:
        clicks = attach_country(changes, self._catalog)
        self._sums.merge(affinity.decay_sums(clicks, self._KEYS, self._config), label)


class TrendingItems(MergeStreamJob):
    """Maintains the ``k`` most clicked items per country over sliding event-time windows.

    The streaming state holds every count. Counts only increase, so a window's new top k come from
    its previous top k and the updated counts, and the table only needs to store the top k.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        k: int = 10,
        slide_sec: int = SECONDS_PER_DAY // 4,
        slides_per_window: int = 4,
    ) -> None:
        super().__init__(spark, folder)
        self._catalog = catalog
        self._leaders = k
        self._slide_sec = slide_sec
        self._slides_per_window = slides_per_window
        schema = "window_start bigint, country string, item_rank int, item_id string, click_count bigint"
        self._table = MergeTable(
            spark, f"{folder}/leaders", schema, self._merge_leaders
        )

    def read(self) -> DataFrame:
        """Return (window_start, country, item_rank, item_id, click_count), including open windows."""
        return self._table.read()

    def _changes(self, sessions: DataFrame) -> DataFrame:
        last_start = col("hit_sec") - pmod("hit_sec", lit(self._slide_sec))
        starts = array(
            *[last_start - n * self._slide_sec for n in range(self._slides_per_window)]
        )
        windowed = distinct_clicks(sessions).withColumn("window_start", explode(starts))
        return windowed.groupBy("window_start", "item_id").agg(
            count("*").alias("click_count")
        )

    def _apply(self, changes: DataFrame, label: str) -> None:
        self._table.merge(self._rank(attach_country(changes, self._catalog)), label)

    def _merge_leaders(self, rows: DataFrame) -> DataFrame:
        grouped = rows.groupBy("window_start", "country", "item_id")
        return self._rank(grouped.agg(F.max("click_count").alias("click_count")))

    def _rank(self, counts: DataFrame) -> DataFrame:
        order_by = [desc("click_count"), "item_id"]
        return top_k(
            counts, ["window_start", "country"], order_by, self._leaders, "item_rank"
        )
