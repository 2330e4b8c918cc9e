"""Vectorized word shingling, with each shingle represented as a 64-bit hash."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.arrays import mix64, sizes_to_offsets, concat_ranges, text_bytes

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# 2^64 divided by the golden ratio: an odd multiplier whose multiples are evenly distributed.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class Hashes(NamedTuple):
    """A ragged array of hashes: the flattened `values` and the count per text in `sizes`."""

    values: np.ndarray
    sizes: np.ndarray

    def each(self) -> list[np.ndarray]:
        """Return one view of `values` per text."""
        offsets = sizes_to_offsets(self.sizes).tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def shingle_sets(
    texts: pa.Array, width: int, separators: bytes = WHITE_SPACE
) -> Hashes:
    """Return the distinct hashes of each text's `width`-word shingles, in ascending order.

    Only A to Z are lowercased. A text with fewer than `width` words yields a single shingle, and
    a text with no words yields none.
    """
    words = _word_hashes(texts, separators)
    offsets = sizes_to_offsets(words.sizes + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.sizes)] = words.values
    window_hashes = padded[:-width].copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[shift : shift - width]

    sizes = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    shingles = Hashes(mix64(window_hashes[concat_ranges(offsets[:-1], sizes)]), sizes)
    for values in shingles.each():
        values.sort()
    values = shingles.values
    text_indices = shingles.owners()
    is_first = np.ones(len(values), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (text_indices[1:] != text_indices[:-1])
    return Hashes(
        values[is_first],
        sizes - np.bincount(text_indices[~is_first], minlength=len(sizes)),
    )


def _word_hashes(texts: pa.Array, separators: bytes) -> Hashes:
    """Hash words in 8-byte chunks, mixing each chunk with its distance from the end of the word."""
    terminated = pc.binary_join_element_wise(
        texts, *(pa.scalar(x, texts.type) for x in ("", " "))
    )
    data, offsets = text_bytes(terminated)
    lowered = data.tobytes().lower()
    word_mask = lowered.translate(bytes(byte not in separators for byte in range(256)))
    boundaries = np.flatnonzero(np.diff(np.frombuffer(word_mask, bool), prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]

    n_chunks = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
    remaining = (np.repeat(ends, n_chunks) - chunk_starts).astype(np.uint64)
    uint64_view = np.ndarray(len(lowered), "<u8", lowered + bytes(8), strides=(1,))
    chunks = uint64_view[chunk_starts] << (64 - 8 * np.minimum(remaining, 8))
    hashes = np.add.reduceat(
        mix64(chunks + remaining * GOLDEN_RATIO_64), sizes_to_offsets(n_chunks)[:-1]
    )
    return Hashes(hashes, np.diff(np.searchsorted(starts, offsets)))
