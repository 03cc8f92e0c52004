"""Byte-level BPE encoding and decoding, vectorized over padded matrices.

Texts are pre-tokenized into pieces by ``SPLIT_PATTERN``. The distinct pieces in each chunk are
bucketed by length, and each bucket becomes a padded matrix of byte IDs. Each iteration merges the
leftmost lowest-rank pair in every row, shifts the remaining IDs left, and drops finished rows.
No shuffle is needed, and each task processes a few megabytes of text at a time.
"""

import base64
import heapq
import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length, when

from tillstream.functions.names import named
from tillstream.llm.batches import (
    GOLDEN_RATIO,
    binary_array,
    character_offsets,
    character_table,
    code_points,
    flatten_bytes,
    limit_arrow_batch_bytes,
    map_texts,
    sizes_to_offsets,
    chunk_ranges,
    struct_array,
)
from tillstream.llm.columns import with_struct_fields

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Contraction suffixes and character classes used in SPLIT_PATTERN.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CHAR_CLASSES = (
    lambda characters: pc.match_substring_regex(characters, r"[\t-\r\x85\p{Z}]"),
    pc.utf8_is_alpha,
    pc.utf8_is_numeric,
)
_WHITESPACE_CLASS = 1

# Sentinel used as row padding and as the rank of unmergeable pairs, so that they sort last.
_NO_MERGE = np.iinfo(np.int32).max
_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
_CHUNK_BYTES = 2 << 20


class _MergeTable:
    """An open-addressing hash table from token ID pairs to the merged ID, which is also the rank."""

    _FREE = -1

    def __init__(self, left: np.ndarray, right: np.ndarray, merged_ids: np.ndarray):
        self._bits = (4 * len(merged_ids) + 1).bit_length()
        self._keys = np.full(1 << self._bits, self._FREE, np.int64)
        self._merged = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys, slots = self._hash(left, right)
        while len(keys):
            is_free = self._keys[slots] == self._FREE
            self._keys[slots[is_free]] = keys[is_free]
            is_inserted = self._keys[slots] == keys
            self._merged[slots[is_inserted]] = merged_ids[is_inserted]
            keys = keys[~is_inserted]
            merged_ids = merged_ids[~is_inserted]
            slots = (slots[~is_inserted] + 1) % len(self._keys)

    def _hash(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        return keys, (keys.view(np.uint64) * GOLDEN_RATIO >> 64 - self._bits).view(
            np.int64
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair of token IDs."""
        keys, slots = self._hash(left, right)
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys != self._FREE))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._keys)
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != self._FREE)]
        return self._merged[slots].reshape(left.shape)


class Vocabulary:
    """A BPE vocabulary in which each token's rank is also its ID. Must include all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary has no id for byte {missing[0]}")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = _MergeTable(*np.array(merges, np.int32).reshape(-1, 3).T)
        self._classes = character_table(*_CHAR_CLASSES)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a file of base64-encoded tokens and ranks. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, returning a flat array of token IDs and each text's offsets into it."""
        data, offsets = flatten_bytes(texts)
        piece_offsets = self._split(data, offsets)
        pieces = binary_array(data, piece_offsets).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(piece_offsets, offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each token ID sequence to bytes, or to null if it contains an unknown ID."""
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), b"")

    def _split(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of ``SPLIT_PATTERN`` matches, vectorized across all texts."""
        chars = code_points(data)
        char_offsets = character_offsets(data)
        is_text_boundary = np.zeros(len(char_offsets), bool)
        is_text_boundary[np.searchsorted(char_offsets, offsets)] = True
        char_classes = self._classes.take(chars)
        is_whitespace = char_classes == _WHITESPACE_CLASS
        is_space = chars == ord(" ")

        # A piece is a run of one character class. The last character of a whitespace run joins
        # the next piece if it is a space, and otherwise forms its own piece.
        is_split = is_text_boundary.copy()
        is_split[1:-1] |= (char_classes[1:] != char_classes[:-1]) & ~is_space[:-1]
        is_split[:-2] |= (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
        )

        apostrophes = np.flatnonzero((chars == ord("'")) & is_split[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + step]]
                matches = matches[chars[matches + step] == ord(letter)]
            is_split[matches + 1] = False
            is_split[matches + 1 + len(suffix)] = True
        return char_offsets[is_split]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece as a list of token IDs. Pieces already in the vocabulary skip merging."""
        data, offsets = flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        piece_ids = pc.index_in(pieces, self._tokens).fill_null(_NO_MERGE).to_numpy()
        in_vocab = piece_ids != _NO_MERGE
        # Each piece's token IDs overwrite its byte IDs, right-padded to the original length.
        ids = np.append(self._byte_ids[data], np.int32(_NO_MERGE))
        ids[:-1][np.repeat(in_vocab, lengths)] = _NO_MERGE
        ids[starts[in_vocab]] = piece_ids[in_vocab]

        buckets = np.where(in_vocab, -1, np.searchsorted(_BUCKET_WIDTHS, lengths))
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)[:, None]
            columns = np.arange(width + 1)
            indices = np.where(
                columns < lengths[rows], starts[rows] + columns, len(data)
            )
            ids[indices] = self._merge_rows(ids[indices])
        for row in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            self._merge_long_piece(ids[offsets[row] : offsets[row + 1]])

        is_token = ids != _NO_MERGE
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(is_token)[offsets], ids[is_token]
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each matrix row until none remain. The last column must be padding."""
        merged = np.full_like(ids, _NO_MERGE)
        rows = np.arange(len(ids))
        ranks = self._pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), pos]
            active = min_rank != _NO_MERGE
            merged[rows[~active], : ids.shape[1]] = ids[~active]
            rows = rows[active]
            ids = ids[active]
            ranks = ranks[active]
            pos = pos[active]
            min_rank = min_rank[active]

            is_prefix = np.arange(ids.shape[1] - 1) <= pos[:, None]
            ids = np.where(is_prefix, ids[:, :-1], ids[:, 1:])
            ranks = np.where(is_prefix[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            ids[row_idx, pos] = min_rank
            for pair_pos in (np.maximum(pos - 1, 0), pos):
                ranks[row_idx, pair_pos] = self._pairs.ranks(
                    ids[row_idx, pair_pos], ids[row_idx, pair_pos + 1]
                )
        return merged

    def _merge_long_piece(self, ids: np.ndarray) -> None:
        """Apply BPE merges in place using a heap, avoiding the quadratic cost of ``_merge_rows``."""
        end = len(ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = [*self._pairs.ranks(ids[:-1], ids[1:]).tolist(), _NO_MERGE]
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        rank_cache: dict[tuple[int, int], int] = {}

        def update_rank(left: int) -> None:
            ranks[left], right = _NO_MERGE, next_pos[left]
            if right < end:
                pair = ids.item(left), ids.item(right)
                if pair not in rank_cache:
                    rank_cache[pair] = self._pairs.ranks(
                        ids[[left]], ids[[right]]
                    ).item()
                ranks[left] = rank_cache[pair]
            if ranks[left] != _NO_MERGE:
                heapq.heappush(heap, (ranks[left], left))

        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] == rank:
                removed_pos = next_pos[pos]
                ids[pos], ids[removed_pos], ranks[removed_pos] = (
                    rank,
                    _NO_MERGE,
                    _NO_MERGE,
                )
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                update_rank(pos)
                if prev_pos[pos] >= 0:
                    update_rank(prev_pos[pos])


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text without truncation, adding ``token_ids`` and ``n_tokens`` columns.

    ``token_ids`` is an integer array or, if ``packed``, a binary value of little-endian unsigned
    32-bit integers, as used in training files. ``round_trip`` also decodes the IDs into a binary
    ``decoded`` column in the same pass. No special tokens are used.

    Null or empty text produces no tokens. All rows are preserved, including duplicates, and
    existing columns with the same names as the output columns are overwritten.
    """

    def tokenize(texts: pa.Array) -> pa.Array:
        ids, offsets = vocabulary.encode(texts)
        if packed:
            token_ids = binary_array(ids.astype("<u4"), offsets)
        else:
            token_ids = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        extra_fields = (
            {"decoded": vocabulary.decode(ids, offsets)} if round_trip else {}
        )
        return struct_array(
            token_ids=token_ids, n_tokens=np.diff(offsets), **extra_fields
        )

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    schema += ", decoded binary" if round_trip else ""
    return with_struct_fields(
        docs_df, map_texts(named(text_col), tokenize, schema, _CHUNK_BYTES)
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode array or packed token IDs into a ``decoded`` column, overwriting any existing one.

    The output is binary because a token sequence may end mid-character. It is null if the input is
    null, is a truncated packed value, or contains a null or out-of-vocabulary ID.
    """
    limit_arrow_batch_bytes()
    ids = named(ids_col)
    packed = dict(df.dtypes)[ids_col] == "binary"
    is_complete = octet_length(ids) % 4 == 0 if packed else ids.isNotNull()

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if packed:
                data, offsets = flatten_bytes(batch)
                flat_ids, offsets = data.view("<i4"), offsets // 4
            else:
                flat_ids = batch.flatten().fill_null(-1).to_numpy()
                offsets = sizes_to_offsets(
                    batch.value_lengths().fill_null(0).to_numpy()
                )
            for start, stop in chunk_ranges(np.diff(offsets), _CHUNK_BYTES):
                bounds = offsets[start : stop + 1]
                yield vocabulary.decode(
                    flat_ids[bounds[0] : bounds[-1]], bounds - bounds[0]
                )

    decoded = arrow_udf(decode_batches, "binary")(when(is_complete, ids))
    return df.withColumn("decoded", when(is_complete, decoded))
