"""Vectorized word tokenization, and hashing of words and word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from pairstats.llm.arrays import expand, mix, counts_to_offsets, to_blobs

_SPACE = ord(" ")
_LONG_WORD_BYTES = 48

# A translation table maps each byte to its normalized form, or to a space if it is a delimiter.
#: Splits on ASCII whitespace and leaves words unchanged.
VERBATIM_TABLE = bytes(
    _SPACE if bytes([code]).isspace() else code for code in range(256)
)
#: Keeps runs of ASCII letters, digits and non-ASCII characters, and lowercases A-Z.
ALPHANUMERIC_TABLE = bytes(
    code if code > 127 or bytes([code]).isalnum() else _SPACE for code in range(256)
).lower()
#: Like ``ALPHANUMERIC_TABLE``, but treats digits as delimiters.
ALPHABETIC_TABLE = ALPHANUMERIC_TABLE.translate(
    bytes.maketrans(b"0123456789", b" " * 10)
)

#: Two independent odd bases for polynomial hashes modulo 2**64.
HASH_BASES = 0xD1342543DE82EF95, 0xAF251AF3B0F025B5


class WordBatch:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Text ``i`` has ``counts[i]`` words, indexed from ``offsets[i]`` up to ``offsets[i + 1]``. A null
    text has no words.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        translation_table: bytes = VERBATIM_TABLE,
    ):
        self._texts = [
            text or b"" for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        self._text_starts = 1 + counts_to_offsets(
            [len(text) + 1 for text in self._texts]
        )
        # Pad the buffer so that the last word can be read eight bytes at a time.
        self._data = b" ".join([b"", *self._texts, b" " * 8]).translate(
            translation_table
        )
        is_word_byte = np.frombuffer(self._data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._starts = boundaries[::2] + 1
        self._sizes = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return all words as UTF-8 bytes."""
        word_bytes = np.frombuffer(self._data.translate(None, b" "), np.uint8)
        return to_blobs(word_bytes, counts_to_offsets(self._sizes))

    def decode(self, indices: np.ndarray) -> list[str]:
        """Decode the words at the given indices."""
        spans = zip(self._starts[indices].tolist(), self._sizes[indices].tolist())
        return [
            self._data[start : start + size].decode(errors="replace")
            for start, size in spans
        ]

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        sizes = (
            self._sizes
            if prefix_bytes is None
            else np.minimum(self._sizes, prefix_bytes)
        )
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)

        def read_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return uint64_view[starts] << (np.maximum(8 - remaining, 0) * 8).view(
                np.uint64
            )

        hashes = mix(read_chunks(self._starts, sizes), sizes)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunks = read_chunks(
                self._starts[pending] + offset, sizes[pending] - offset
            )
            hashes[pending] = mix(hashes[pending] ^ chunks)
            pending = pending[sizes[pending] > offset + 8]
        for index, start in zip(pending, self._starts[pending]):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self._data[start : start + sizes[index]]
            )
        return hashes

    def windows(
        self, width: int, short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and word start and end of each ``width``-word window in a text.

        With ``short``, a text with fewer words, including an empty one, produces a single window.
        """
        text_indices, positions = expand(
            np.maximum(self.counts - width + 1, int(short))
        )
        starts = self.offsets[text_indices] + positions
        return (
            text_indices,
            starts,
            starts + np.minimum(self.counts, width)[text_indices],
        )

    def cut_out(self, text_index: int, spans: list[tuple[int, int]]) -> bytes:
        """Return a text with the given sorted word spans removed, keeping surrounding delimiters."""
        first, last = (self.offsets[text_index] + np.array(spans) - (0, 1)).T
        byte_ranges = np.column_stack(
            [self._starts[first], self._starts[last] + self._sizes[last]]
        )
        bounds = [
            0,
            *(byte_ranges.ravel() - self._text_starts[text_index]).tolist(),
            None,
        ]
        return b"".join(
            self._texts[text_index][start:end]
            for start, end in zip(bounds[::2], bounds[1::2])
        )


def rolling_hashes(
    word_hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    base: int = HASH_BASES[0],
) -> np.ndarray:
    """Compute each window's Rabin-Karp hash, treating its word hashes as digits in ``base``.

    An odd base is invertible modulo 2**64, so a window's hash is the rescaled difference of two
    prefix sums. This takes constant time per window, regardless of its width.
    """

    def powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(word_hashes) + 1, factor, np.uint64))

    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * powers(pow(base, -1, 2**64))[1:], out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * powers(base)[ends]
