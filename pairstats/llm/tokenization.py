"""Tokenize documents into pieces of token ids, using a ``tokenizers`` tokenizer file."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pairstats.llm.arrays import expand, counts_to_offsets, to_blobs
from pairstats.llm.frames import select_id_and_text
from pairstats.llm.tasks import map_batches, map_slices
from pairstats.llm.words import WordBatch

SEQUENCE_TOKENS = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLICE_BYTES = 2 * 2**20
_MAX_CACHED_IDS = 6 * 2**20
_WORDS_PER_CALL = 256


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_piece_tokens: int = SEQUENCE_TOKENS,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the token ids into pieces.

    Returns ``doc_id, piece, start, length, ids``. A document is split only if it has more than
    ``max_piece_tokens`` ids, and every piece but the last is full. ``piece`` is a zero-based index,
    ``start`` is the piece's token offset in the document, and ``ids`` holds little-endian uint32
    values. The tokenizer file is read on the driver and broadcast.

    Set ``by_word`` if the tokenizer discards whitespace, so that encoding a text is equivalent to
    encoding its words. Each worker then encodes each distinct word once, which is many times faster.

    A null or empty text produces one piece containing only ``eos_id``. Every row is tokenized in
    full, even if its id is null or duplicated. Other columns are ignored, and empty input produces
    empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        _BroadcastTokenizer(tokenizer_json, by_word)
    )

    def check_whitespace(_: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"drops": [tokenizer_bc.value.drops_white_space()]})

    # Run the check in a task, because the driver would never release the tokenizer's memory.
    check_df = map_batches(
        docs.sparkSession.range(1, numPartitions=1), check_whitespace, "drops boolean"
    )
    if by_word and not check_df.collect()[0].drops:
        raise ValueError(
            f"{tokenizer_path} encodes white space, so it cannot be applied by word"
        )

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, offsets = tokenizer_bc.value.encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        doc_indices, piece_indices = expand(-(-doc_lengths // max_piece_tokens))
        starts = piece_indices * max_piece_tokens
        lengths = np.minimum(doc_lengths[doc_indices] - starts, max_piece_tokens)
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
        }
        columns |= {
            "start": starts,
            "length": lengths,
            "ids": to_blobs(ids, counts_to_offsets(lengths)),
        }
        yield pa.record_batch(columns)

    return map_slices(
        select_id_and_text(docs), tokenize_batch, _PIECES_SCHEMA, _SLICE_BYTES
    )


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    sample_text = " It's  one,\ttwo\n\n3 4\x0b\x0c\r. "
    return encode(sample_text) == [
        token for word in sample_text.split() for token in encode(word)
    ]


class _BroadcastTokenizer:
    """A broadcastable tokenizer definition. Workers cache the encoder while their tasks use it."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._definition = tokenizer_json
        self._by_word = by_word

    def drops_white_space(self) -> bool:
        return _drops_white_space(Tokenizer.from_str(self._definition))

    @cached_property
    def encoder(self) -> TextEncoder | CachedWordEncoder:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return CachedWordEncoder(tokenizer) if self._by_word else TextEncoder(tokenizer)


class TextEncoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        id_arrays = [np.array(encoding.ids, _TOKEN_ID_DTYPE) for encoding in encodings]
        return np.concatenate(id_arrays), counts_to_offsets(
            [len(ids) for ids in id_arrays]
        )


class CachedWordEncoder:
    """Caches token ids by word hash, and clears the cache once its size exceeds ``cached_ids``."""

    def __init__(self, tokenizer: Tokenizer, cached_ids: int = _MAX_CACHED_IDS):
        self._tokenizer = tokenizer
        self._cached_ids = cached_ids
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if len(self._ids) + len(self._hashes) > self._cached_ids:
            self._forget()
        words = WordBatch(texts)
        hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[inverse] = np.arange(len(inverse))
        is_cache_miss = self._hashes.searchsorted(hashes) == self._hashes.searchsorted(
            hashes, "right"
        )
        self._learn(hashes[is_cache_miss], words.decode(word_indices[is_cache_miss]))

        cache_indices = self._hashes.searchsorted(hashes)
        starts = self._starts[cache_indices][inverse]
        token_counts = self._sizes[cache_indices][inverse]
        offsets = counts_to_offsets(token_counts)
        token_indices = np.repeat(starts - offsets[:-1], token_counts) + np.arange(
            offsets[-1]
        )
        return self._ids[token_indices], offsets[words.offsets]

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, _TOKEN_ID_DTYPE)
        self._starts = self._sizes = np.empty(0, np.int32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        id_arrays = [self._ids]
        token_counts = np.zeros(len(words), np.int32)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            id_arrays.append(np.array(encoding.ids, _TOKEN_ID_DTYPE))
            word_ids = np.array(encoding.word_ids, np.int64)
            token_counts[start : start + len(batch)] = np.bincount(
                word_ids, minlength=len(batch)
            )
        positions = self._hashes.searchsorted(hashes)
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._starts = np.insert(
            self._starts,
            positions,
            len(self._ids) + counts_to_offsets(token_counts)[:-1],
        )
        self._sizes = np.insert(self._sizes, positions, token_counts)
        self._ids = np.concatenate(id_arrays)
