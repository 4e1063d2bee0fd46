"""Byte-level BPE encoding and decoding, implemented as DuckDB queries inside each Spark task.

A regex pre-tokenizes texts into words, and each word starts as one row per byte. A recursive query joins adjacent
token pairs to the merge table and merges each word's leftmost lowest-rank pair until no merge applies. Decoding
joins ids to the vocabulary and concatenates the bytes in order. There is no shuffle, and each worker caches the ids
of recent words. The ids match those of the `tiktoken` library without special tokens.

The query runs one iteration per merge, so its cost is quadratic in word length. Long words are therefore encoded in
pieces. The result is still exact, because a token sequence is the encoding of its bytes if and only if every adjacent
pair is the encoding of its own bytes: the tokens around each piece boundary are re-encoded until that holds.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from spendtrace.llm.batches import (
    to_binary_array,
    chunk_slices,
    split_texts_at,
    to_list_array,
    lengths_to_offsets,
    get_offsets,
    offsets_to_row_indices,
    apply_chunked,
    broadcast_model,
    get_text_buffers,
)
from spendtrace.llm.frames import pack_row, unpack_row, null_to_empty
from spendtrace.llm.memo import TokenCache

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PIECE_BYTES = 64
SEAM_TOKENS = 4
# These three limits bound a Python worker's memory regardless of text length.
QUERY_ROWS = 2**17
MAX_CACHE_BYTES = 2**25
DATABASE_MEMORY_LIMIT = "128MB"

BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, place, token, following, settled) AS (
    SELECT word, place, token, following, false FROM word_bytes
    UNION ALL (
        WITH chosen AS (
            SELECT word, min((merged::BIGINT << 32) + place) AS pair
            FROM tokens JOIN merges ON head = token AND tail = following
            WHERE NOT settled
            GROUP BY word
        )
        SELECT word, if(place > joint, place - 1, place), if(place = joint + 1, merged, token),
               if(place = joint - 1, merged, following), joint IS NULL
        FROM tokens
        LEFT JOIN (SELECT word, (pair & 4294967295)::INT AS joint, (pair >> 32)::INT AS merged FROM chosen) USING (word)
        WHERE NOT settled AND place IS DISTINCT FROM joint
    )
)
SELECT word, list(token ORDER BY place) AS ids FROM tokens WHERE settled GROUP BY word
"""
CONCATENATE_TOKENS_SQL = """
SELECT text, unhex(string_agg(digits, '' ORDER BY place)) AS content
FROM text_tokens JOIN vocabulary USING (token)
GROUP BY text
"""

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_OTHER_ASCII = (np.arange(256) < 128) & ~_IS_ASCII_LETTER


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the vocabulary from a `.tiktoken` file. The path only needs to be accessible to the submitting process."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_texts(
    docs: DataFrame,
    ranks: dict[bytes, int],
    *,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add an `ids` column with each text's token ids, without truncation. Null or empty text gives an empty array.

    Rows are encoded independently, empty input gives empty output, and existing columns of the same name are replaced.
    With `round_trip`, the same task also decodes the ids into a binary `decoded` column so callers can verify them.
    """
    codec = broadcast_model(docs.sparkSession, BytePairCodec(ranks))
    fields = (
        {"ids": "array<int>", "decoded": "binary"}
        if round_trip
        else {"ids": "array<int>"}
    )

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode(ids)] if round_trip else [ids], list(fields)
        )

    result_type = f"struct<{', '.join(f'{name}: {sql_type}' for name, sql_type in fields.items())}>"
    encoded = pack_row(
        docs, encoded=apply_chunked(encode, result_type, null_to_empty(text_column))
    )
    return unpack_row(encoded.select("row", "encoded.*"), *fields)


def decode_ids(
    rows: DataFrame, ranks: dict[bytes, int], *, ids_column: str = "ids"
) -> DataFrame:
    """Add a binary `decoded` column, which is empty for a null or empty array. A null or unknown id raises an error."""
    codec = broadcast_model(rows.sparkSession, BytePairCodec(ranks))
    ids = coalesce(ids_column, array()).cast("array<int>")
    return unpack_row(
        pack_row(
            rows,
            decoded=apply_chunked(
                lambda chunk: codec.value.decode(chunk), "binary", ids
            ),
        ),
        "decoded",
    )


class BytePairCodec:
    """A BPE codec that is serialized as its ranks and lazily builds an in-process database in each Python worker."""

    def __init__(self, ranks: dict[bytes, int]):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        Regardless of context, the split pattern starts a word at a space followed by non-whitespace, and ends one
        where a letter is followed by a non-letter. Splitting there first lets the regex run on distinct segments only.
        """
        content, offsets = get_text_buffers(texts)
        spaces = np.flatnonzero(content[:-1] == ord(" "))
        letter_ends = (
            np.flatnonzero(
                _IS_ASCII_LETTER[content[:-1]] & _IS_OTHER_ASCII[content[1:]]
            )
            + 1
        )
        split_points = np.concatenate(
            [spaces[~_IS_WHITESPACE_LEAD_BYTE[content[spaces + 1]]], letter_ends]
        )
        return self._stretches.joined_ids(
            *split_texts_at(content, offsets, split_points)
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        tokens = ids.flatten()
        if pc.is_in(tokens, self._vocabulary["token"]).false_count:
            raise ValueError("an id is not in the vocabulary")
        text_indices = offsets_to_row_indices(get_offsets(ids)).astype(np.int32)
        sizes = np.zeros(len(ids), np.int64)
        buffers = []
        for start in range(0, len(tokens) or 1, QUERY_ROWS):
            positions = np.arange(
                start, min(start + QUERY_ROWS, len(tokens)), dtype=np.int32
            )
            columns = {
                "text": text_indices[positions],
                "place": positions,
                "token": tokens.take(positions),
            }
            decoded = self._query(
                CONCATENATE_TOKENS_SQL, "text_tokens", **columns
            ).sort_by("text")
            content, offsets = get_text_buffers(decoded["content"].combine_chunks())
            sizes[decoded["text"].to_numpy()] += np.diff(offsets)
            buffers.append(content)
        return to_binary_array(lengths_to_offsets(sizes), np.concatenate(buffers))

    @cached_property
    def _stretches(self) -> TokenCache:
        return TokenCache(self._encode_stretches, MAX_CACHE_BYTES)

    def _encode_stretches(self, segments: pa.StringArray) -> pa.ListArray:
        words = pa.array(
            map(regex.compile(SPLIT_PATTERN).findall, segments.to_pylist()),
            pa.list_(pa.string()),
        )
        return TokenCache(self._encode_words).joined_ids(
            words.values, get_offsets(words)
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words. A word in the vocabulary maps directly to its token, even if merges would not produce it."""
        content = words.cast(pa.binary())
        whole_word_ids = (
            self._vocabulary["token"]
            .take(pc.index_in(content, self._vocabulary["content"]))
            .combine_chunks()
        )
        unmatched_indices = (
            pc.indices_nonzero(whole_word_ids.is_null()).to_numpy().astype(np.int64)
        )
        merged_ids = self._contract_in_pieces(content.take(unmatched_indices))
        return _replace_at_indices(
            to_list_array(np.arange(len(words) + 1), whole_word_ids),
            unmatched_indices,
            merged_ids,
        )

    def _contract_in_pieces(self, words: pa.BinaryArray) -> pa.ListArray:
        content, offsets = get_text_buffers(words)
        piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // PIECE_BYTES))
        word_indices = offsets_to_row_indices(piece_offsets)
        split_points = (
            offsets[word_indices]
            + (np.arange(len(word_indices)) - piece_offsets[word_indices]) * PIECE_BYTES
        )
        pieces = self._contract(
            to_binary_array(np.append(split_points, len(content)), content)
        )
        long_word_indices = np.flatnonzero(np.diff(piece_offsets) > 1)
        stitched_ids = pa.array(
            self._sewn(
                to_list_array(piece_offsets, pieces).take(long_word_indices).to_pylist()
            ),
            _TOKEN_IDS_TYPE,
        )
        return _replace_at_indices(
            to_list_array(get_offsets(pieces)[piece_offsets], pieces.flatten()),
            long_word_indices,
            stitched_ids,
        )

    def _sewn(self, words: list[list[list[int]]]) -> Iterator[list[int]]:
        """Join each word's pieces, re-encoding a growing window at each boundary until its outer tokens are stable."""
        boundary_windows = [
            (*left[-SEAM_TOKENS:], *right[:SEAM_TOKENS])
            for pieces in words
            for left, right in pairwise(pieces)
        ]
        precomputed = dict(
            zip(boundary_windows, self._contract_again(boundary_windows))
        )
        reencode = lru_cache(
            lambda window: precomputed.get(window) or self._contract_again([window])[0]
        )
        for ids, *pieces in words:
            for piece in pieces:
                radius = SEAM_TOKENS
                while True:
                    window = (*ids[-radius:], *piece[:radius])
                    new_ids = reencode(window)
                    if (radius >= len(ids) or new_ids[0] == window[0]) and (
                        radius >= len(piece) or new_ids[-1] == window[-1]
                    ):
                        break
                    radius *= 2
                ids[-radius:] = new_ids + piece[radius:]
            yield ids

    def _contract_again(self, windows: list[tuple[int, ...]]) -> list[list[int]]:
        return (
            self._contract(self.decode(pa.array(windows, _TOKEN_IDS_TYPE))).to_pylist()
            if windows
            else []
        )

    def _contract(self, words: pa.BinaryArray) -> pa.ListArray:
        id_chunks = []
        for row_slice in chunk_slices(words, QUERY_ROWS, QUERY_ROWS):
            content, offsets = get_text_buffers(words[row_slice])
            word_indices = offsets_to_row_indices(offsets).astype(np.int32)
            positions = (np.arange(len(content)) - offsets[word_indices]).astype(
                np.int32
            )
            tokens = self._byte_ids[content]
            next_tokens = pa.array(
                np.roll(tokens, -1), mask=np.roll(positions, -1) == 0
            )
            merged = self._query(
                BPE_MERGE_SQL,
                "word_bytes",
                word=word_indices,
                place=positions,
                token=tokens,
                following=next_tokens,
            )
            id_chunks += merged.sort_by("word")["ids"].cast(_TOKEN_IDS_TYPE).chunks
        return pa.chunked_array(id_chunks, _TOKEN_IDS_TYPE).combine_chunks()

    def _query(
        self, statement: str, table: str, **columns: np.ndarray | pa.Array
    ) -> pa.Table:
        self._database.register(table, pa.table(columns))
        try:
            return self._database.sql(statement).to_arrow_table()
        finally:
            self._database.unregister(table)

    @cached_property
    def _vocabulary(self) -> pa.Table:
        return pa.table(
            {
                "content": list(self._ranks),
                "token": pa.array(self._ranks.values(), pa.int32()),
            }
        )

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        """A DuckDB connection with the `merges` and `vocabulary` tables.

        Two tokens can merge whenever their concatenated bytes form a token. That token's rank is also its id.
        """
        ranks = self._ranks
        merges = (
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        connection = duckdb.connect(
            config={
                "threads": 1,
                "temp_directory": "",
                "memory_limit": DATABASE_MEMORY_LIMIT,
            }
        )
        columns = list(np.fromiter(merges, np.dtype((np.int32, 3))).T)
        connection.from_arrow(pa.table(columns, ["head", "tail", "merged"])).create(
            "merges"
        )
        connection.from_arrow(self._vocabulary).select(
            "token, hex(content) AS digits"
        ).create("vocabulary")
        return connection


def _replace_at_indices(
    values: pa.Array, places: np.ndarray, replacements: pa.Array
) -> pa.Array:
    take_indices = np.arange(len(values))
    take_indices[places] = len(values) + np.arange(len(places))
    return pa.concat_arrays([values, replacements]).take(take_indices)
