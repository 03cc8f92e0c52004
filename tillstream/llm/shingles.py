"""Word shingling, MinHash signatures and pairwise comparison for batches of a few thousand sets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.batches import (
    GOLDEN_RATIO,
    flatten_bytes,
    sizes_to_offsets,
    run_starts,
    splitmix64,
    chunk_ranges,
)

NUM_MINHASHES = 128
MINHASH_DTYPE = np.dtype("<u2")
# Approximate cost of counting a token's pairs individually, relative to matrix multiplication.
_PAIR_COST = 500
_CHUNK_SIZE = 1 << 20


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with fewer words, including an empty text, produces a single shingle of all its words.
    """
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    in_word = np.append(False, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    word_hashes = _word_hashes(data, starts, ends - starts)

    # Zero-pad each text so that shingles do not cross text boundaries.
    word_counts = np.diff(np.searchsorted(starts, offsets))
    padded = np.zeros(len(word_hashes) + width * len(texts), np.uint64)
    padded[
        np.arange(len(word_hashes))
        + width * np.repeat(np.arange(len(texts)), word_counts)
    ] = word_hashes
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for step in range(width):
        hashes = hashes * GOLDEN_RATIO + padded[step : step + len(hashes)]
    hashes = splitmix64(hashes).view(np.int64)

    set_starts = sizes_to_offsets(word_counts + width)[:-1]
    set_ends = set_starts + np.maximum(word_counts - width + 1, 1)
    sorted_shingles = (
        np.sort(hashes[start:end])
        for start, end in zip(set_starts.tolist(), set_ends.tolist())
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_shingles]


def _word_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word by summing position-dependent hashes of its 8-byte chunks."""
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = sizes_to_offsets(chunk_counts)
    byte_offsets = (
        np.arange(chunk_offsets[-1]) - np.repeat(chunk_offsets[:-1], chunk_counts)
    ) * 8
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    excess_bits = 8 * np.maximum(
        byte_offsets + 8 - np.repeat(lengths, chunk_counts), 0
    ).view(np.uint64)
    chunks = uint64_view[np.repeat(starts, chunk_counts) + byte_offsets] << excess_bits
    position_salts = (byte_offsets.view(np.uint64) * 8 + excess_bits + 1) * GOLDEN_RATIO
    return np.add.reduceat(splitmix64(chunks + position_salts), chunk_offsets[:-1])


def compute_minhash_signatures(shingle_sets: list[np.ndarray], seed: int) -> np.ndarray:
    """Return one MinHash signature row per set.

    The fraction of matching values in two rows estimates the Jaccard similarity of their sets.
    """
    multipliers = np.random.default_rng(seed).integers(
        1 << 32, size=(NUM_MINHASHES, 1), dtype=np.uint32
    )
    signatures = np.full(
        (len(shingle_sets), NUM_MINHASHES), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(signatures, shingle_sets):
        for start in range(0, len(shingles), 1024):
            permuted = (multipliers | 1) * shingles[start : start + 1024].astype(
                np.uint32
            )
            np.minimum(signature, permuted.min(axis=1), out=signature)
    return splitmix64(signatures.astype(np.uint64)).astype(MINHASH_DTYPE)


def count_intersections(
    tokens: np.ndarray, sizes: np.ndarray, num_left: int
) -> np.ndarray:
    """Return the pairwise intersection sizes between the first ``num_left`` sets and the rest.

    ``tokens`` holds the concatenated sets. If all sets are on the left, they are compared with
    each other. Frequent tokens are counted by matrix multiplication, and the rest pair by pair.
    """
    order = np.argsort(tokens)
    set_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    doc_freqs = np.diff(run_starts(tokens[order]), append=len(order))
    set_ids = set_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    token_ids = np.repeat(np.arange(len(doc_freqs), dtype=np.int32), doc_freqs)

    is_left = set_ids < num_left
    is_self_join = num_left == len(sizes)
    rows, row_tokens = set_ids[is_left], token_ids[is_left]
    columns = rows if is_self_join else set_ids[~is_left] - num_left
    column_tokens = row_tokens if is_self_join else token_ids[~is_left]
    intersections = np.zeros(
        (num_left, num_left if is_self_join else len(sizes) - num_left), np.int32
    )
    row_freqs = np.bincount(row_tokens, minlength=len(doc_freqs))
    column_freqs = np.bincount(column_tokens, minlength=len(doc_freqs))
    is_frequent = (
        row_freqs * column_freqs * _PAIR_COST > intersections.size + 8 * _PAIR_COST
    )

    sides = [
        (
            side_sets[is_frequent[side_tokens]],
            (np.cumsum(is_frequent) - 1)[side_tokens[is_frequent[side_tokens]]],
            size,
        )
        for side_sets, side_tokens, size in zip(
            (rows, columns), (row_tokens, column_tokens), intersections.shape
        )
    ]
    for token_start, token_stop in pairwise(
        [*range(0, is_frequent.sum(), _CHUNK_SIZE // len(sizes) + 1), is_frequent.sum()]
    ):
        indicators = [
            _indicator_matrix(*side, token_start, token_stop) for side in sides
        ]
        np.add(
            intersections,
            indicators[0] @ indicators[1].T,
            out=intersections,
            casting="unsafe",
        )

    rows, row_tokens = (
        rows[~is_frequent[row_tokens]],
        row_tokens[~is_frequent[row_tokens]],
    )
    pair_counts = column_freqs[row_tokens]
    column_starts = sizes_to_offsets(column_freqs)[row_tokens]
    for start, stop in chunk_ranges(pair_counts, _CHUNK_SIZE):
        counts = pair_counts[start:stop]
        offsets = sizes_to_offsets(pair_counts[start:stop])
        matched_columns = columns[
            np.repeat(column_starts[start:stop] - offsets[:-1], counts)
            + np.arange(offsets[-1])
        ]
        flat_indices = (
            np.repeat(rows[start:stop] * intersections.shape[1], counts)
            + matched_columns
        )
        np.add.at(intersections.ravel(), flat_indices, np.int32(1))
    if is_self_join:
        np.fill_diagonal(intersections, sizes)
    return intersections


def _indicator_matrix(
    set_ids: np.ndarray,
    tokens: np.ndarray,
    num_sets: int,
    token_start: int,
    token_stop: int,
) -> np.ndarray:
    """Build the set-by-token matrix for ``token_start:token_stop``. ``tokens`` must be sorted."""
    start, stop = np.searchsorted(tokens, (token_start, token_stop))
    matrix = np.zeros((num_sets, token_stop - token_start), np.float32)
    matrix[set_ids[start:stop], tokens[start:stop] - token_start] = 1
    return matrix


def find_component_roots(adjacency: np.ndarray, column_offset: int = 0) -> np.ndarray:
    """Return the lowest node ID in each node's connected component.

    Rows of the adjacency matrix are numbered from node 0, and columns from ``column_offset``.
    """
    roots = np.arange(max(len(adjacency), column_offset + adjacency.shape[1]))
    for start in range(0, len(adjacency), 64):
        block = adjacency[start : start + 64]
        roots_differ = roots[start : start + len(block), None] != roots[column_offset:]
        left, right = np.nonzero(block & roots_differ)
        left, right = left + start, right + column_offset
        while (roots[left] != roots[right]).any():
            edge_roots = roots[left], roots[right]
            np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return roots
