"""Byte-level BPE using a pretrained rank file: encode text to token ids and decode ids to bytes.

Each task splits a block of documents into words and applies the merges once per distinct word in
the block (see ``merge_replay``). Re-encoding a word is cheaper than shuffling it, so blocks are
processed independently and neither texts nor words are shuffled between executors.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from hearthwalk.llm.merge_replay import MergeTable, replay_merges
from hearthwalk.llm.texts import (
    lists,
    lookup_indices,
    run_offsets,
    slice_by_bytes,
    to_struct_array,
    sanitize_text,
)
from hearthwalk.llm.word_split import SPLIT_PATTERN, split_by_pattern

# Bytes of text encoded per merge replay. Intermediate arrays use about ten times this much memory.
BLOCK_BYTES = 2**25

_AUDIT_BATCH_SIZE = 256


class BytePairVocabulary:
    """A BPE vocabulary of token ``ranks`` (also the token ids) and a pre-tokenization ``pattern``.

    It is serialized with the tasks and takes about 30 bytes per token.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        if not all(bytes([value]) in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        if len(id_to_token) < len(ranks) or min(id_to_token) < 0:
            raise ValueError("every token needs a rank of its own that is not negative")
        if regex.compile(pattern).groups:
            raise ValueError("the pattern may have no capturing group")
        self.pattern = pattern
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self.merges = MergeTable(ranks)

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairVocabulary:
        """Load a file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null ``texts`` as token ids. Words already in the vocabulary skip merging."""
        words, word_indices, word_counts = _dictionary_encode_words(texts, self.pattern)
        vocab_indices = lookup_indices(words, self.tokens)
        is_oov = vocab_indices == len(self.tokens)
        single_token_ids = np.arange(len(self.tokens), dtype=np.int32)
        encodings = pa.concat_arrays(
            [
                lists(np.ones_like(single_token_ids), pa.array(single_token_ids)),
                replay_merges(words.filter(is_oov), self.merges),
            ]
        )
        ids = encodings.take(
            np.where(is_oov, vocab_indices + np.cumsum(is_oov) - 1, vocab_indices)
        ).take(word_indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(run_offsets(word_counts)), ids.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ``ids`` to bytes; null if it is null or has a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        decoded = pc.binary_join(
            lists(ids.value_lengths().fill_null(0).to_numpy(), tokens), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)


def encode_documents(
    docs: DataFrame, vocabulary: BytePairVocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each (doc_id, text) row of ``docs`` into (doc_id, ids) without a shuffle.

    Special token strings are treated as ordinary text. If a pair occurs more than once in a word,
    the leftmost is merged first. Null or empty text produces no ids. Duplicate rows and rows with a
    null id are encoded like any other. The result does not depend on ``block_bytes``.
    """

    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(vocabulary.encode, slice_by_bytes(texts, block_bytes)))
        )

    return docs.select(
        "doc_id", arrow_udf(encode, "array<int>")(sanitize_text()).alias("ids")
    )


def decode_token_ids(ids: Column | str, vocabulary: BytePairVocabulary) -> Column:
    """Decode an array of ``ids`` to bytes; null if the array is null or has a null or unknown id.

    A full array decodes to the text's UTF-8 bytes, but a slice of it may end mid-character.
    """

    def decode(batch: pa.Array) -> pa.Array:
        return vocabulary.decode(batch)

    return arrow_udf(decode, "binary")(ids)


def audit_token_ids(encoded: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Return (doc_id, n_tokens, ids_sha256, decoded_sha256) for each ``encode_documents`` row.

    The checksums cover the ids as little-endian 32-bit integers, and the decoded bytes. The audit
    is a single UDF over the ids, so it runs in the same Python worker as the encoder.
    """

    def audit(batch: pa.Array) -> pa.Array:
        id_hashes, decoded_hashes = [], []
        for start in range(0, len(batch), _AUDIT_BATCH_SIZE):
            sub_batch = batch.slice(start, _AUDIT_BATCH_SIZE)
            for ids, decoded in zip(sub_batch, vocabulary.decode(sub_batch)):
                id_hashes.append(
                    hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                )
                decoded_hashes.append(hashlib.sha256(decoded.as_buffer()).hexdigest())
        n_tokens = batch.value_lengths().cast(pa.int64())
        return to_struct_array(
            n_tokens=n_tokens, ids_sha256=id_hashes, decoded_sha256=decoded_hashes
        )

    audit_udf = arrow_udf(
        audit, "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    return encoded.select("doc_id", audit_udf("ids").alias("audit")).select(
        "doc_id", "audit.*"
    )


def _dictionary_encode_words(
    texts: pa.Array, pattern: str
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return distinct words as bytes, each word's dictionary index, and each text's word count."""
    words, counts = zip(
        *(split_by_pattern(batch, pattern) for batch in slice_by_bytes(texts))
    )
    encoded = pa.concat_arrays(words).dictionary_encode()
    return encoded.dictionary, encoded.indices, np.concatenate(counts)
