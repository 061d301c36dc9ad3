"""Byte-level BPE encoding and decoding with a rank file.

The rank file's vocabulary is written as a SentencePiece BPE model: every byte becomes
one character, every token a piece scored by its negative rank, and text is taken as it
stands.  Merging the best-scored neighbours first is then the same as merging by lowest
rank, and a piece's number is its rank.  Texts are first split by the vocabulary's
pattern; each distinct match is encoded once per task and remembered.
"""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Splits a text into the pieces within which tokens may be merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 1 << 17
REMEMBERED_LENGTH = 64
_TO_CHARACTER = {byte: byte + 256 for byte in range(256)}


def read_ranks(path: str | None = None) -> list[bytes]:
    """Token bytes in rank order, from a file of ``base64 rank`` lines.  By default the
    50k byte vocabulary in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: a length-delimited string, an integer or a float."""
    def varint(n: int) -> bytes:
        out = b""
        while n > 127:
            out += bytes([n & 127 | 128])
            n >>= 7
        return out + bytes([n])
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def _characters(raw: bytes) -> str:
    return raw.decode("latin-1").translate(_TO_CHARACTER)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece model whose piece numbers are the tokens' ranks."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _field(1, _characters(token).encode()) + _field(2, -float(rank)) + _field(3, normal))
              for rank, token in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, identity)


@lru_cache(maxsize=2)
def _encoder(model: bytes):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return processor, regex.compile(SPLIT_PATTERN), {}


def encode(text: Column, tokens: list[bytes]) -> Column:
    """Token ids of a whole text (array<int>); none for an empty or missing text."""
    model = sentencepiece_model(tokens)

    @F.arrow_udf("array<int>")
    def ids_of(column: pa.Array) -> pa.Array:
        processor, pattern, known = _encoder(model)
        rows = []
        for value in column:
            found = pattern.findall(value.as_py() or "")
            if len(known) > REMEMBERED:
                known.clear()
            new = [part for part in set(found) if part not in known]
            coded = processor.encode([_characters(part.encode()) for part in new], num_threads=1) if new else []
            known.update(zip(new, (np.array(ids, np.int32).tobytes() for ids in coded)))
            rows.append(b"".join(map(known.__getitem__, found)))
            for part in new:
                if len(part) > REMEMBERED_LENGTH:
                    del known[part]
        ends = np.r_[0, np.cumsum([len(row) // 4 for row in rows], dtype=np.int64)].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    # Spark repeats a deterministic function wherever its column is used; encoding is too slow for that.
    return ids_of.asNondeterministic()(text)


def decode(ids: Column, tokens: list[bytes]) -> Column:
    """Bytes (binary) that the token ids stand for; missing ids give no bytes."""
    @F.arrow_udf("binary")
    def bytes_of(column: pa.Array) -> pa.Array:
        flat, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        return pa.array([b"".join(map(tokens.__getitem__, flat[a:b].tolist()))
                         for a, b in zip(ends, ends[1:])], pa.binary())

    return bytes_of(ids)
