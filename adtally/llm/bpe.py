"""Byte-level BPE: a backtracking encoder and a decoder backed by an offset table.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE
encoding of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The
encoder therefore never applies merges. It greedily takes the longest token that is compatible with
the previous one, and backtracks when there is none.

Token ids are stored as one binary value per text: little-endian unsigned 32-bit integers, the
format that training data loaders memory-map. ``unpack_ids`` converts such a value to an array.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from adtally.llm.frames import with_fields
from adtally.llm.tasks import (
    WorkerSingleton,
    T,
    unflatten_bytes,
    flatten_bytes,
    map_values,
    lengths_to_offsets,
)

ID_BYTES = 4
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Factory that takes tokenizer JSON and returns a function that encodes one word as packed ids.
Merger = Callable[[str], Callable[[str], bytes]]

# Maximum entries in each of a worker's two caches, and the longest chunk worth caching.
_MAX_CACHE_ENTRIES = 1 << 18
_CACHE_CHUNK_BYTES = 64

# Vocabularies map these bytes to the same code points, and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}
_SPACE = chr(0x100 + ord(" "))


def encode_texts(
    docs_df: DataFrame, tokenizer_path: str | None = None, merger: Merger | None = None
) -> DataFrame:
    """Add ``token_ids``, the packed ids of each full ``text``, matching the tokenizers library.

    No special tokens are added, but any that appear literally in a text are encoded as their ids.
    Null and empty texts produce no ids. ``tokenizer_path`` only needs to exist on the driver and
    defaults to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory. ``merger`` defaults to
    ``BacktrackingMerger``.
    """
    encoder_factory = partial(Encoder, merger=merger or BacktrackingMerger)
    encoder = WorkerSingleton(
        docs_df.sparkSession, encoder_factory, read_tokenizer(tokenizer_path)
    )
    ids = map_values(col("text"), lambda texts: encoder.get().encode(texts), "binary")
    return docs_df.withColumn("token_ids", ids)


def decode_texts(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text decoded from ``token_ids``, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decoder = WorkerSingleton(df.sparkSession, Decoder, read_tokenizer(tokenizer_path))
    text = map_values(col("token_ids"), lambda ids: decoder.get().decode(ids), "string")
    return df.withColumn("decoded", text)


def encode_and_decode(
    docs_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_texts``, using one Python worker per task, not two."""
    tokenizer_json = read_tokenizer(tokenizer_path)
    encoder = WorkerSingleton(
        docs_df.sparkSession,
        partial(Encoder, merger=BacktrackingMerger),
        tokenizer_json,
    )
    decoder = WorkerSingleton(docs_df.sparkSession, Decoder, tokenizer_json)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.get().encode(texts)
        decoded = decoder.get().decode(ids)
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    return with_fields(
        docs_df, map_values(col("text"), round_trip, "token_ids binary, decoded string")
    )


def count_ids(token_ids: Column) -> Column:
    """Return the number of token ids in a packed value."""
    return (length(token_ids) / ID_BYTES).cast("long")


def unpack_ids(token_ids: Column) -> Column:
    """Convert a packed value to an array of token ids."""
    hex_ids = regexp_extract_all(F.hex(token_ids), lit(".{8}"), 0)

    def parse_id(hex_id: Column) -> Column:
        return conv(
            regexp_replace(hex_id, "(..)(..)(..)(..)", "$4$3$2$1"), 16, 10
        ).cast("long")

    return transform(hex_ids, parse_id)


def pack_id(token_id: int) -> bytes:
    """Pack a token id as a little-endian unsigned 32-bit integer."""
    return token_id.to_bytes(ID_BYTES, "little")


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as JSON text. Raise ``ValueError`` unless it is plain byte-level BPE."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
    ]
    unsupported += map(
        model.get, ("dropout", "end_of_word_suffix", "continuing_subword_prefix")
    )
    unsupported += [model.get("ignore_merges")]
    for token in spec["added_tokens"]:
        unsupported += map(token.get, ("single_word", "lstrip", "rstrip"))
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class PairTable(dict):
    """Maps a token pair to whether BPE encodes their concatenated text as exactly that pair.

    Tokens are identified by rank: single bytes first, then merges in order. The full table would
    have billions of entries, so they are computed lazily and cached.
    """

    def __init__(self) -> None:
        self._halves: list[tuple[int, int] | None] = [None] * len(_CHAR_TO_BYTE)
        self._merged: dict[tuple[int, int], int] = {}

    def add_merge(self, left: int, right: int) -> int:
        """Register a merge and return the new token's rank. Must be called before any lookup."""
        self._merged[left, right] = len(self._halves)
        self._halves.append((left, right))
        return self._merged[left, right]

    def stay_apart(self, left: int, right: int) -> bool:
        """Check whether two tokens are compatible by undoing their merges, latest first.

        They are incompatible if, at any step, the two subtokens at the boundary have a merge that
        ranks before the one just undone. Ties go to the leftmost merge.
        """
        rank_limit = len(self._halves)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if self._halves[max(left, right)] is None:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def __missing__(self, pair: tuple[int, int]) -> bool:
        return _cache_put(self, pair, self.stay_apart(*pair))


class BacktrackingMerger:
    """Encodes a word, given in the vocabulary's byte-level alphabet, as packed ids."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        self._compatible = PairTable()
        ranks = {character: rank for rank, character in enumerate(_CHAR_TO_BYTE)}
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ranks.get(left), ranks.get(right)
            # Skip merges whose two parts can never be adjacent, as their tokens are unreachable.
            if None not in pair and self._compatible.stay_apart(*pair):
                ranks[left + right] = self._compatible.add_merge(*pair)

        self._lengths = [len(token) for token in ranks]
        self._packed = [pack_id(spec["model"]["vocab"][token]) for token in ranks]
        self._shorter = [
            next(
                (
                    ranks[token[:-n]]
                    for n in range(1, len(token))
                    if token[:-n] in ranks
                ),
                None,
            )
            for token in ranks
        ]
        # Match in reverse to find the tokens that start at each position rather than end there.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            self._automaton.add_word(token[::-1], rank)
        self._automaton.make_automaton()

    def __call__(self, word: str) -> bytes:
        """Encode ``word`` by backtracking. Dead ends are never revisited, so this is linear time."""
        lengths = self._lengths
        next_prefix = self._shorter
        compatible = self._compatible
        # Positions count from the end of the word. Matches at a position are yielded longest first.
        longest_match = dict(reversed(list(self._automaton.iter(word[::-1]))))
        tokens, dead_ends = [], set()
        pos = len(word) - 1
        token = longest_match[pos]
        while pos >= 0:
            if token is None:
                dead_ends.add(pos)
                pos += lengths[tokens[-1]]
                token = next_prefix[tokens.pop()]
            elif pos - lengths[token] in dead_ends or (
                tokens and not compatible[tokens[-1], token]
            ):
                token = next_prefix[token]
            else:
                tokens.append(token)
                pos -= lengths[token]
                token = longest_match.get(pos)
        return b"".join([self._packed[rank] for rank in tokens])


def library_merger(tokenizer_json: str) -> Callable[[str], bytes]:
    """Return a merger backed by the tokenizers library. Its ids match ``BacktrackingMerger``."""
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    return lambda word: b"".join([pack_id(token.id) for token in tokenize(word)])


class Encoder:
    """Encodes arrays of texts by pre-tokenizing them and passing uncached words to a merger."""

    def __init__(self, tokenizer_json: str, merger: Merger) -> None:
        added_tokens = json.loads(tokenizer_json)["added_tokens"]
        self._special = {
            token["content"].encode(): pack_id(token["id"]) for token in added_tokens
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._merge = merger(tokenizer_json)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed ids of each text. Repeated chunks are encoded only once."""
        data, offsets = flatten_bytes(texts)
        chunk_offsets = self._chunk_offsets(data, offsets)
        chunks = unflatten_bytes(data, chunk_offsets).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        cached_ids = list(map(self._known.get, distinct_chunks))
        encoded = [
            ids or self._learn(chunk) for chunk, ids in zip(distinct_chunks, cached_ids)
        ]
        ids, id_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        return unflatten_bytes(
            ids, id_offsets[np.searchsorted(chunk_offsets, offsets)]
        ).cast(pa.binary())

    def _chunk_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return offsets that are guaranteed word boundaries, based on two adjacent bytes alone."""
        is_whitespace = (data == 0x20) | (data - np.uint8(0x09) < 5)
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        # Non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3.
        is_visible = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
        is_last_whitespace = is_whitespace[:-1] & is_visible[1:]

        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_split[1:-1] |= is_last_whitespace & (data[:-1] != 0x20)
        is_split[:-2] |= is_last_whitespace

        boundaries = offsets.tolist()
        for start, stop in zip(boundaries[:-1], boundaries[1:]):
            for match in self._special_pattern.finditer(data.data, start, stop):
                is_split[match.start() : match.end()] = False
                boundaries.extend(match.span())
        # Bytes after a text or special-token boundary must not split the whitespace before it.
        is_split[np.array(boundaries) - 1] = False
        is_split[boundaries] = True
        return np.flatnonzero(is_split)

    def _learn(self, chunk: bytes) -> bytes:
        ids = self._encode_chunk(chunk)
        return (
            _cache_put(self._known, chunk, ids)
            if len(chunk) <= _CACHE_CHUNK_BYTES
            else ids
        )

    def _encode_chunk(self, chunk: bytes) -> bytes:
        if chunk in self._special:
            return self._special[chunk]
        if chunk.removeprefix(b" ").isalpha():
            # Fast path: a run of ASCII letters is one word, and only a leading space needs mapping.
            return self._merge(chunk.decode().replace(" ", _SPACE))
        words = self._split(chunk.decode(errors="replace"))
        return b"".join([self._merge(word) for word, _ in words])


class Decoder:
    """Decodes arrays of packed ids using a contiguous buffer of token bytes and its offsets."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        id_to_bytes = {
            token_id: bytes(map(_CHAR_TO_BYTE.get, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        # All out-of-range ids map to an empty sentinel entry at the end.
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        offsets = lengths_to_offsets(np.array([len(token) for token in tokens]))
        self._table = unflatten_bytes(
            np.frombuffer(b"".join(tokens), np.uint8), offsets
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each packed value to text."""
        data, offsets = flatten_bytes(packed_ids)
        ids = np.minimum(data.view("<u4"), len(self._table) - 1)
        token_bytes, token_offsets = flatten_bytes(self._table.take(ids))
        raw_texts = unflatten_bytes(
            token_bytes, token_offsets[offsets // ID_BYTES]
        ).to_numpy(zero_copy_only=False)
        return pa.array(
            [value.decode(errors="replace") for value in raw_texts], pa.string()
        )


def _cache_put(cache: dict, key: object, value: T) -> T:
    """Store and return ``value``, clearing the cache first if it is full."""
    if len(cache) >= _MAX_CACHE_ENTRIES:
        cache.clear()
    cache[key] = value
    return value
