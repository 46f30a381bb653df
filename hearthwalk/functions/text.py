"""Parsers for the site's text values: numbers, amenity lists, CSV lines and archived lists.

Patterns end in ``\\z`` because ``$`` would accept a trailing newline, and use possessive
quantifiers so that text of any length is matched without backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    forall,
    length,
    lit,
    map_from_entries,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    to_json,
    transform,
    when,
)

_INTEGER_PATTERN = r"^ *[+-]?[0-9]{1,9} *\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_QUOTED_LIST_PATTERN = r"^\['[^']++'(?:, '[^']++')*+\]\z"


def is_integer_string(text: Column) -> Column:
    """Check whether ``text`` is one to nine digits, optionally signed and padded with spaces."""
    return text.rlike(_INTEGER_PATTERN)


def number_or_zero(text: Column) -> Column:
    """Parse ``text`` as an integer, returning 0 for invalid or null input."""
    return when(is_integer_string(text), text.try_cast("int")).otherwise(0)


def probability(text: Column) -> Column:
    """Parse ``text`` as a decimal number in [0, 1], returning null if invalid or out of range."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & value.between(0, 1), F.abs(value))


def amenity_flags(amenities: Column) -> dict[str, Column]:
    """Return 0/1 flags for ``wifi`` and ``pool``, using a case-sensitive substring match."""
    return {
        word: when(amenities.contains(word), 1).otherwise(0)
        for word in ("wifi", "pool")
    }


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, with null for empty ones. Return null if quoting is malformed.

    ``from_csv`` is unsuitable: it needs one schema for all files and accepts malformed quoting.
    """
    fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    is_well_formed = line.rlike(
        rf"^(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"
    )
    return when(is_well_formed, transform(fields, _parse_csv_field))


def _parse_csv_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_quoted_list(text: Column) -> Column:
    """Extract the ids from a list literal such as ``['VH1', '0042']``, preserving order."""
    return regexp_extract_all(text, lit("'([^']++)'"), 1)


def is_quoted_list(text: Column) -> Column:
    """Check whether ``text`` is a valid, non-empty list of distinct quoted ids. Never null."""
    parsed_once = array(parse_quoted_list(text))
    all_distinct = forall(
        parsed_once, lambda ids: size(array_distinct(ids)) == size(ids)
    )
    return text.isNotNull() & text.rlike(_QUOTED_LIST_PATTERN) & all_distinct


def build_payload_json(entries: Column) -> Column:
    """Serialize an array of (key, value) structs to a JSON object with keys in ascending order."""
    return to_json(map_from_entries(sort_array(entries)))
