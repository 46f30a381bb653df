"""Parse the CSV files delivered by other teams from a table with one row per line.

Column order varies between files, so each line is joined to its own file's header.
Lines are parsed in their existing partitions; no file is ever collected into a single task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    size,
    when,
)

from hearthwalk.functions.text import csv_fields, probability
from hearthwalk.operators.joins import lookup

LINE_COLUMNS = ("file_name", "line_no", "line_text")
OK = "ok"


def parse_predictions(lines: DataFrame) -> DataFrame:
    """Parse prediction file lines and add a ``status``. Values are null unless it is ``ok``."""
    columns = {
        "client_id": "clientId",
        "item_id": "product_id",
        "prediction": "prediction",
    }
    parsed = _parse(lines, "predictions_", columns)
    status = coalesce(
        "problem",
        when(col("client_id").isNull() | col("item_id").isNull(), "no_id"),
        when(col("prediction").isNull(), "bad_value"),
        lit(OK),
    )
    typed = parsed.withColumn("prediction", probability(col("prediction")))
    return _null_invalid_values(typed.withColumn("status", status), columns)


def parse_audience(lines: DataFrame) -> DataFrame:
    """Parse audience file lines and add a ``status``. Values are null unless it is ``ok``."""
    columns = {"client_id": "clientId", "last_date": "last_date"}
    status = coalesce("problem", when(col("client_id").isNull(), "no_id"), lit(OK))
    return _null_invalid_values(
        _parse(lines, "audience_", columns).withColumn("status", status), columns
    )


def _parse(lines: DataFrame, prefix: str, columns: Mapping[str, str]) -> DataFrame:
    """Extract ``columns`` (output name to header name) from every line after a file's first.

    ``problem`` is ``malformed`` if there is no valid header or the line does not match its field
    count, ``header`` if the line repeats the header, and null otherwise.
    """
    lines = lines.filter(col("file_name").startswith(prefix))
    tokenized = lines.withColumn("fields", csv_fields(col("line_text")))
    positions = array(
        *[array_position("fields", csv_name) for csv_name in columns.values()]
    )
    headers = (
        tokenized.filter("line_no = 1")
        .select(
            "file_name",
            col("line_text").alias("header"),
            size("fields").alias("width"),
            positions.alias("places"),
        )
        .filter(array_min("places") > 0)
    )
    is_valid = coalesce(array_size("fields") == col("width"), lit(False))
    problem = when(~is_valid, "malformed").when(
        col("line_text") == col("header"), "header"
    )
    values = [
        get("fields", (col("places")[index] - 1).cast("int")).alias(name)
        for index, name in enumerate(columns)
    ]
    data_lines = lookup(
        tokenized.filter("line_no <> 1"), headers, ["file_name"], "left"
    )
    return data_lines.select(*LINE_COLUMNS, problem.alias("problem"), *values)


def _null_invalid_values(parsed: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    values = [when(col("status") == OK, col(name)).alias(name) for name in columns]
    return parsed.select(*LINE_COLUMNS, "status", *values)
