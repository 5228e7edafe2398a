"""Split text on ASCII whitespace and hash the words, with Column and executor-side helpers."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array_join, coalesce, lit, regexp_extract_all

from casedesk.llm.arrays import mix64, chunk_slices

WORD = r"[^\x20\x09-\x0D]+"

# Process texts in chunks of this many bytes so that their arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# Words up to this size use a vectorized hash, eight bytes at a time; others are hashed one by one.
SHORT_WORD_BYTES = 32

# Keeps an eight-byte read from the start of the last word in bounds.
PADDING = b" " * 8


class Words(NamedTuple):
    """64-bit word hashes for a batch of texts; text i has `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray


def split_words(text: Column) -> Column:
    """Split a text into an array of words. Null gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def normalize_whitespace(text: Column) -> Column:
    """Trim a text and collapse each run of ASCII whitespace to a single space."""
    return array_join(split_words(text), " ")


def utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Null gives empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def hashed_words(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[slice, Words]]:
    """Yield the row slice and word hashes for each chunk of a text column."""
    data = utf8(texts)
    for rows in chunk_slices([len(text) for text in data], CHUNK_BYTES):
        yield rows, _split_and_hash(data[rows])


def string_hashes(strings: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string. Optimized for many short strings."""
    (joined,) = pc.binary_join(pa.ListArray.from_arrays([0, len(strings)], strings), "")
    lengths = pc.binary_length(strings).to_numpy().astype(np.int64)
    return _hash_words(
        bytes(joined.as_buffer()) + PADDING, np.cumsum(lengths) - lengths, lengths
    )


def word_boundaries(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word."""
    data = np.frombuffer(b" %b " % text, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    return boundaries[0::2], boundaries[1::2]


def _split_and_hash(texts: list[bytes]) -> Words:
    joined = b" ".join([*texts, PADDING])
    starts, stops = word_boundaries(joined)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Words(
        _hash_words(joined, starts, stops - starts),
        np.searchsorted(starts, text_starts),
    )


def _hash_words(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    byte_masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
    hashes = mix64(uint64_view[starts] & byte_masks[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        blocks = (
            uint64_view[starts[pending] + offset] & byte_masks[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ blocks)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(buffer[starts[i] : starts[i] + lengths[i]])
    return mix64(hashes + lengths.view(np.uint64))
