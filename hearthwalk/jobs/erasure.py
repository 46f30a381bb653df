"""Apply erasure requests to the stored sessions, audience, predictions and lists.

Requests identify accounts, but rows are keyed by browser. Sessions link the two: every browser that
ever used a requested account is deleted from all four tables, and a session without a browser is
deleted if it used such an account itself. Erasure does not cascade to a browser's other accounts.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    struct,
    when,
)

from hearthwalk.operators.joins import lookup
from hearthwalk.operators.pages import COMMON_DIMENSIONS
from hearthwalk.sources import schemas
from hearthwalk.sources.merge_table import MergeTable
from hearthwalk.sources.scratch import release, stage, stage_and_measure
from hearthwalk.sources.tables import Tables

log = logging.getLogger(__name__)

SESSIONS_TABLE = "web_sessions"
# Erase sessions last so that a restarted run can still resolve the same browsers from them.
_SCHEMAS = {
    "push_audience": schemas.AUDIENCE,
    "propensity_feed": schemas.PROPENSITY_FEED,
    "pushed_lists": schemas.PUSHED_LISTS,
    SESSIONS_TABLE: schemas.SESSIONS,
}
_DATE_COLUMNS = {"pushed_lists": "list_date", SESSIONS_TABLE: "session_date"}


class ClientStore:
    """The four client data tables, each a ``MergeTable`` in ``base_dir``, bucketed by client."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.tables = {
            name: MergeTable(
                spark, f"{base_dir}/{name}", schema.toDDL(), partition_by="client_id"
            )
            for name, schema in _SCHEMAS.items()
        }

    def load(self, inputs: Tables) -> None:
        """Copy from ``inputs`` any tables that are not yet in the store."""
        for name, table in self.tables.items():
            if not table.version():
                table.merge(
                    inputs.spark.read.schema(table.schema).parquet(inputs.path(name))
                )

    def folders_to_purge(self) -> list[str]:
        """Return the obsolete directories that still exist but are no longer read."""
        return [
            folder
            for table in self.tables.values()
            for folder in table.obsolete_folders()
        ]


def erase_accounts(accounts: DataFrame, store: ClientStore) -> DataFrame:
    """Erase all rows in ``store`` linked to the ``account`` values in ``accounts``.

    Returns (table_name, table_date, rows_before, rows_erased, rows_kept, clients_kept) per table
    and original date (null for undated tables). Retained counts come from rereading the table.

    Each table is updated atomically, rewriting only the buckets of the erased browsers. After an
    interruption all tables are readable and a rerun finishes the work; later reruns write nothing.
    Obsolete directories are removed only if this ``store`` instance wrote them. Those from earlier
    runs are left to the storage owner and **still contain the erased rows** until every directory
    listed by ``store.folders_to_purge()`` has been deleted.
    """
    owner_accounts = _with_owner(store.tables[SESSIONS_TABLE].read()).select(
        "owner", explode(_session_accounts()).alias("account")
    )
    matched = lookup(
        owner_accounts, accounts.select("account").distinct(), ["account"], "left_semi"
    )
    owners = stage(matched.select("owner").distinct())
    try:
        reports = [
            _erase_from_table(name, table, owners)
            for name, table in store.tables.items()
        ]
    finally:
        release(owners)
    for folder in store.folders_to_purge():
        log.warning("the erasure is not complete until %s is deleted", folder)
    return reduce(DataFrame.union, reports)


def _erase_from_table(name: str, table: MergeTable, owners: DataFrame) -> DataFrame:
    """Delete the rows belonging to ``owners`` from one table and return its erasure report."""
    date_col = expr(_DATE_COLUMNS.get(name, "date(NULL)"))
    flagged_owners = owners.withColumn("erased", lit(True))
    before, metrics = stage_and_measure(
        lookup(_with_owner(table.read()), flagged_owners, ["owner"], "left")
        .groupBy(date_col.alias("table_date"))
        .agg(count("*").alias("rows_before"), count("erased").alias("rows_erased")),
        erased=F.sum("rows_erased"),
    )
    if metrics["erased"]:
        table.rewrite(
            owners.select("owner.client_id"),
            lambda df: lookup(_with_owner(df), owners, ["owner"], "left_anti"),
        )
    table.drop_own_obsolete()

    agg_exprs = count("*").alias("rows_kept"), count_distinct("client_id").alias(
        "clients_kept"
    )
    after = table.read().groupBy(date_col.alias("day")).agg(*agg_exprs)
    counts = (
        before.join(after, expr("table_date <=> day"), "left").drop("day").fillna(0)
    )
    return stage(counts.select(lit(name).alias("table_name"), "*"))


def _with_owner(df: DataFrame) -> DataFrame:
    """Add the ``owner`` join key: the row's browser or, for a session without one, its accounts."""
    hit_accounts = (
        _session_accounts() if "hits" in df.columns else lit(None).cast("array<string>")
    )
    accounts = when(isnull("client_id"), hit_accounts).alias("accounts")
    return df.withColumn("owner", struct("client_id", accounts))


def _session_accounts() -> Column:
    """Return the distinct accounts across all of a session's hits."""
    dimensions = flatten(array_compact("hits.custom_dimensions"))
    account_dims = F.filter(
        dimensions, lambda d: d.dim_index == COMMON_DIMENSIONS["user_id_user"]
    )
    return array_distinct(account_dims["dim_value"])
