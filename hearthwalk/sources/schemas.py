"""Declared schemas of the input tables.

Ids are always strings: client ids look like decimals and some item ids are digits with leading
zeros, so schema inference would merge ``1.10`` with ``1.1`` and ``0042`` with ``42``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _sessions_schema(hit_schema: StructType) -> StructType:
    return _struct(
        session_date=DateType(),
        client_id=StringType(),
        visit_id=LongType(),
        visit_start=LongType(),
        hits=ArrayType(hit_schema),
    )


HIT = _struct(
    time_ms=LongType(),
    hit_number=LongType(),
    event_info=_struct(event_category=StringType(), event_action=StringType()),
    ecommerce_action=_struct(action_type=StringType()),
    product=ArrayType(_struct(product_sku=StringType())),
    custom_dimensions=ArrayType(
        _struct(dim_index=IntegerType(), dim_value=StringType())
    ),
)
SESSIONS = _sessions_schema(HIT)
SESSIONS_WITHOUT_DIMENSIONS = _sessions_schema(
    StructType([field for field in HIT if field.name != "custom_dimensions"])
)
CATALOG = _struct(
    property_code=StringType(), country=StringType(), snapshot_date=DateType()
)
AUDIENCE = _struct(client_id=StringType(), last_date=StringType())
PROPENSITY_FEED = _struct(
    client_id=StringType(), product_id=StringType(), prediction=DoubleType()
)
PUSHED_LISTS = _struct(
    client_id=StringType(), list_text=StringType(), list_date=DateType()
)
INBOX_LINES = _struct(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
MODEL_NODES = _struct(
    node_id=LongType(),
    tree_id=LongType(),
    node_depth=IntegerType(),
    feature_index=IntegerType(),
    node_value=DoubleType(),
    yes_id=LongType(),
    no_id=LongType(),
)
EVENTS = _struct(
    event_id=LongType(),
    ts=TimestampNTZType(),
    user_id=LongType(),
    event_type=StringType(),
    props=StringType(),
)


class SchemaMismatch(ValueError):
    """Raised when a file is missing a declared field or stores it with a different type."""


def check_schema(actual: StructType, expected: StructType) -> None:
    """Raise unless every expected field, including nested ones, is present with the expected type.

    Reading with a declared schema silently turns a renamed field into nulls, so exports are
    validated once, at ingestion. Extra fields are allowed.
    """
    mismatches = _find_mismatches(actual, expected, "")
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))


def _find_mismatches(actual: DataType, expected: DataType, path: str) -> list[str]:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _find_mismatches(actual.elementType, expected.elementType, path)
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        mismatches = []
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name in actual.names:
                mismatches += _find_mismatches(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                mismatches.append(f"{field_path} is missing")
        return mismatches
    if actual != expected:
        return [f"{path} is {actual.simpleString()}, not {expected.simpleString()}"]
    return []
