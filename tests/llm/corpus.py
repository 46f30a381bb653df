"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Column and variable names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    "key row rows times size serial fingerprint kept assessment score label length start offset"
    " piece rank value path matches gaps found x i verdict count hash shard page _slice a.b `q`"
).split()

_COMMON_WORDS = {
    "en": "the of and to a in is that it for",
    "de": "der die und in den von zu das mit ist",
}
_SYLLABLES = {
    "en": "th er on ing wh ly tion ea ble sh",
    "de": "sch ung ei ä ü keit ver ch pf ß",
}


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    """Generate deterministic sentences from common words and random pseudowords."""
    rng = random.Random(seed)
    common = _COMMON_WORDS[lang].split()
    syllables = _SYLLABLES[lang].split()
    tokens = [
        (
            rng.choice(common)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(words)
    ]
    sentences = (" ".join(tokens[start : start + 12]) for start in range(0, words, 12))
    return " ".join(f"{sentence[0].upper()}{sentence[1:]}." for sentence in sentences)


def document(doc_id, text, lang="en", source="web") -> tuple:
    """Build a row matching the ``DOCUMENTS`` schema."""
    return doc_id, text, lang, source, None if text is None else len(text)


# Covers nulls in every column, empty and very long texts, duplicate rows and duplicate ids.
EDGE_CASE_DOCUMENTS = [
    document(-1, None),
    document(-2, ""),
    document(-3, " \t\n\v\f\r "),
    document(-4, "one"),
    document(-5, "TWO Wörds"),
    document(
        -6, "a\u00a0b c\x1cd\u2028e \x00 😀 e\u0301 中文 <|endoftext|> IT'S", lang=None
    ),
    document(-7, prose(-7, words=40_000), source=None),
    document(-8, "x" * 30_000, source=""),
    *[document(-9, prose(-9_000))] * 3,
    document(-10, prose(-10_000)),
    document(-10, prose(-10_001), source="books"),
    *[document(None, prose(-11_000))] * 2,
    (None, None, None, None, None),
]


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENTS
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each of ``CLASHING_NAMES``."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
    placeholder = create_map(lit("a"), lit(1))
    extra_columns = [name for name in CLASHING_NAMES if name not in struct.names]
    return df.repartition(3).select(
        "*", *(placeholder.alias(name) for name in extra_columns)
    )


def split_words(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sample_rows(folder: str, name: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
