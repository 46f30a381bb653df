"""Audience selection and send order for recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc_nulls_last, lit

from hearthwalk.operators.clickstream import PAIR
from hearthwalk.operators.joins import lookup
from hearthwalk.operators.ordering import number_rows

UNKNOWN_CLIENT = -1


def audience_members(audience: DataFrame) -> DataFrame:
    """Deduplicate the audience by ``client_id``, dropping null ids.

    Keeps the maximum ``last_date``, compared as a string, and the row count as ``mentions``.
    """
    return (
        audience.filter("client_id IS NOT NULL")
        .groupBy("client_id")
        .agg(F.max("last_date").alias("last_date"), count("*").alias("mentions"))
    )


def order_audience(members: DataFrame) -> DataFrame:
    """Add a 1-based ``send_position``: most recently contacted first, then by ``client_id``."""
    return number_rows(
        members, [desc_nulls_last("last_date"), "client_id"], "send_position"
    )


def dense_user_ids(clicks: DataFrame) -> DataFrame:
    """Return (client_id, user_idx), numbering distinct clients from 1 in ``client_id`` order."""
    return number_rows(clicks.select("client_id").distinct(), ["client_id"], "user_idx")


def attach_user_idx(df: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Add each client's ``user_idx``, or ``UNKNOWN_CLIENT`` if it has none."""
    return lookup(df, user_ids, ["client_id"], "left").fillna(
        {"user_idx": UNKNOWN_CLIENT}
    )


def keep_known_users(df: DataFrame, known_users: DataFrame) -> DataFrame:
    """Filter ``df`` to the clients in ``known_users``. Assumes few rows per client in ``df``."""
    return df.join(known_users.select("client_id").distinct(), "client_id", "left_semi")


def mark_pairs(df: DataFrame, pairs: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` that is true if the row's (client_id, item_id) is in ``pairs``."""
    flags = pairs.select(*PAIR).distinct().withColumn(flag_col, lit(True))
    return (
        df.join(flags, PAIR, "left")
        .fillna({flag_col: False})
        .select(*df.columns, flag_col)
    )
