"""Test data builders for sessions, edges and folders of input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthwalk.config import RunConfig
from hearthwalk.sources import schemas

CONFIG = RunConfig(run_date=date(2024, 1, 31), batch_pause_sec=0)
YESTERDAY = CONFIG.yesterday
DAY = 86_400

SCHEMAS = {
    "web_sessions": schemas.SESSIONS,
    "catalog_main": schemas.CATALOG,
    "catalog_partner": schemas.CATALOG,
    "push_audience": schemas.AUDIENCE,
    "propensity_feed": schemas.PROPENSITY_FEED,
    "pushed_lists": schemas.PUSHED_LISTS,
    "inbox_lines": schemas.INBOX_LINES,
    "model_nodes": schemas.MODEL_NODES,
    "events": schemas.EVENTS,
}

Dimensions = Mapping[int, str | None] | Iterable[tuple[int, str | None]]


def hit(
    time_ms: int | None = 0,
    number: int | None = 1,
    category: str = "other",
    action_type: str = "0",
    items: Sequence[str | None] = (),
    dimensions: Dimensions = (),
) -> tuple:
    entries = list(
        dimensions.items() if isinstance(dimensions, Mapping) else dimensions
    )
    products = [(item,) for item in items]
    return (time_ms, number, (category, "page open"), (action_type,), products, entries)


def click(*items: str | None, **fields) -> tuple:
    return hit(action_type="2", items=items, **fields)


def booking(*items: str | None, **fields) -> tuple:
    return hit(action_type="6", items=items, **fields)


def view(
    item: str | None, dimensions: Mapping[int, str | None] | None = None, **fields
) -> tuple:
    return hit(
        category="product detail", dimensions={59: item, **(dimensions or {})}, **fields
    )


def search(dimensions: Dimensions = (), **fields) -> tuple:
    return hit(category="lister", dimensions=dimensions, **fields)


def session(
    client_id: str | None,
    *hits: tuple | None,
    start: int = 1000,
    day: date = YESTERDAY,
    visit: int = 1,
) -> tuple:
    return (day, client_id, visit, start, list(hits))


def model(*trees: tuple | float) -> list[tuple]:
    """Build node rows from trees given as a leaf value or (feature_index, threshold, yes, no)."""
    rows: list[tuple] = []

    def add_node(tree_id: int, node: tuple | float, depth: int) -> int:
        if not isinstance(node, tuple):
            rows.append(
                (len(rows), tree_id, depth, -1, float(node), len(rows), len(rows))
            )
        else:
            yes_id, no_id = (add_node(tree_id, child, depth + 1) for child in node[2:])
            rows.append(
                (len(rows), tree_id, depth, node[0], float(node[1]), yes_id, no_id)
            )
        return len(rows) - 1

    for tree_id, tree in enumerate(trees):
        add_node(tree_id, tree, 0)
    return rows


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct_type), struct_type)


def sessions(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, rows, schemas.SESSIONS)


def edges(spark: SparkSession, scores: Mapping[tuple[str, str], int]) -> DataFrame:
    """Build scored edges for a single country from {(client_id, item_id): score}."""
    rows = [(*pair, "NL", score / 1000, score) for pair, score in scores.items()]
    schema = "client_id string, item_id string, country string, affinity double, score bigint"
    return make_df(spark, rows, schema)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``folder``; those not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
