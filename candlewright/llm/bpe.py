"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary.

Text is split into pre-tokens. In typical text most are already in the vocabulary and are looked
up with a minimal perfect hash. The rest are encoded with heap-based pair merging.
"""

import base64
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, inline

from candlewright.functions.columns import with_columns_evaluated_once
from candlewright.llm.execution import prepare_python_workers
from candlewright.llm.expressions import sanitize_utf8
from candlewright.llm.perfect_hash import PerfectHash
from candlewright.llm.text_arrays import Ragged, iter_text_chunks

# The split pattern that the public byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, the version tiktoken uses for splitting. They are
# treated as symbols here too, so that tokenization matches tiktoken.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHARACTER = "[{}]".format(
    regex.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS)
)

# Size limit of each worker's LRU cache of merge results, in bytes of pre-tokens.
REMEMBERED_BYTES = 8 * 2**20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PIECE_BYTES = 4 * 2**20


class Tokenizer:
    """Byte-level BPE tokenizer whose token ids are also merge ranks. It has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._whole_tokens = PerfectHash(pa.array(list(ranks), pa.binary()))
        self._whole_ids = pa.array([[rank] for rank in ranks.values()], _TOKEN_IDS_TYPE)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._remembered = pa.array([], pa.binary()), pa.array([], _TOKEN_IDS_TYPE)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a rank file with one base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids; null texts produce an empty list."""
        return pa.concat_arrays(
            [self._encode(chunk) for chunk in iter_text_chunks(texts, _PIECE_BYTES)]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it is null or has an unknown id."""
        flat_ids = ids.values
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b"")
        return pc.if_else(ids.is_valid(), joined, None)

    def _encode(self, texts: pa.Array) -> pa.Array:
        has_newer = pc.match_substring_regex(texts, _NEWER_CHARACTER)
        splits = map(self._split, texts.to_pylist(), has_newer.to_pylist())
        chunked = pa.chunked_array(
            [pa.array(parts, pa.binary()) for parts in splits], pa.binary()
        )
        text_offsets = np.cumsum([0, *map(len, chunked.chunks)])
        pre_tokens = chunked.combine_chunks().dictionary_encode()
        positions = self._whole_tokens.find(pre_tokens.dictionary)
        oov_indices = np.flatnonzero(positions < 0)
        positions[oov_indices] = len(self._whole_ids) + np.arange(len(oov_indices))
        merged_ids = self._merged(pre_tokens.dictionary.take(oov_indices))
        ids = pa.concat_arrays([self._whole_ids, merged_ids]).take(
            positions[pre_tokens.indices.to_numpy()]
        )
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _split(self, text: str, has_newer_characters: bool) -> list[str]:
        if not has_newer_characters:
            return self._pattern.findall(text, concurrent=False)
        masked = regex.sub(_NEWER_CHARACTER, "\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _merged(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode distinct out-of-vocabulary pre-tokens, using and updating the merge cache."""
        cached, cached_ids = self._remembered
        input_indices = (
            pc.index_in(cached, value_set=pre_tokens).fill_null(-1).to_numpy()
        )
        positions = np.full(len(pre_tokens), -1)
        positions[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(positions < 0)
        positions[misses] = len(cached) + np.arange(len(misses))
        new_ids = [
            _merge_pairs(piece, self._ranks)
            for piece in pre_tokens.take(misses).to_pylist()
        ]
        ids = pa.concat_arrays([cached_ids, pa.array(new_ids, _TOKEN_IDS_TYPE)]).take(
            positions
        )

        unused = pa.array(input_indices < 0)
        recent = pa.concat_arrays([pre_tokens, cached.filter(unused)])
        recent_ids = pa.concat_arrays([ids, cached_ids.filter(unused)])
        cutoff = np.searchsorted(
            np.cumsum(pc.binary_length(recent).to_numpy()), REMEMBERED_BYTES
        )
        self._remembered = recent[:cutoff], recent_ids[:cutoff]
        return ids


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` for each full ``text``; null and empty texts get an empty array.

    Rows are encoded independently with no shuffle, so duplicates are preserved and empty input
    gives empty output. Other columns pass through; an existing ``token_ids`` is replaced. Only the
    vocabulary is broadcast. Encoding a pre-token of n bytes takes O(n log n), even for large n.
    """
    broadcast = _broadcast_tokenizer(documents, tokenizer)

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return broadcast.value.encode(texts)

    # Evaluate once; Spark would otherwise rerun the UDF for every downstream use of the ids.
    new_columns = {"token_ids": encode_udf(sanitize_utf8("text"))}
    return with_columns_evaluated_once(documents.drop(*new_columns), new_columns)


def decode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``; null if the array is null or has an unknown id.

    The column is binary because a slice of a token sequence may end mid-character.
    """
    broadcast = _broadcast_tokenizer(documents, tokenizer)

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return broadcast.value.decode(ids)

    return documents.withColumn("decoded", decode_udf("token_ids"))


def round_trip(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF, using one Python worker per task.

    Also adds ``packed_ids``: the ids as little-endian unsigned 32-bit integers, the format used
    in training files.
    """
    broadcast = _broadcast_tokenizer(documents, tokenizer)
    new_columns = ["token_ids", "packed_ids", "decoded"]

    @arrow_udf("token_ids array<int>, packed_ids binary, decoded binary")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        ids = broadcast.value.encode(texts)
        packed = pa.array(
            (row.astype("<u4").tobytes() for row in Ragged.of(ids).rows()), "binary"
        )
        return pa.StructArray.from_arrays(
            [ids, packed, broadcast.value.decode(ids)], new_columns
        )

    return documents.drop(*new_columns).select(
        "*", inline(array(round_trip_udf(sanitize_utf8("text"))))
    )


def _broadcast_tokenizer(documents: DataFrame, tokenizer: Tokenizer):
    prepare_python_workers(documents.sparkSession)
    return documents.sparkSession.sparkContext.broadcast(tokenizer)


def _merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge adjacent parts, lowest rank first and leftmost on ties, and return the token ids.

    Parts form a doubly linked list indexed by start offset. A heap entry is skipped as stale
    when the pair at its start offset no longer ends at its end offset.
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (r, i, i + 2)
        for i in range(size - 1)
        if (r := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids
