"""Tokenize documents and split the token ids into pieces that each fit one training sequence."""

import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import AddedToken, Tokenizer

from casedesk.llm.arrays import concat_ranges
from casedesk.llm.frames import use_small_batches
from casedesk.llm.words import string_hashes

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Maximum number of words and token ids cached per Python worker (48 MB in total).
MEMORY_WORDS = 1 << 21
MEMORY_IDS = 1 << 22

# Uncached words are encoded in batches of this size, joined by a separator no word can contain.
WORDS_PER_CALL = 256
WORD_BREAK = "\n"


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    by_words: bool = False,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the ids into pieces of at most `max_tokens`.

    `tokenizer_file` is a `tokenizers` JSON file, which is read on the driver and broadcast.
    Set `by_words` if the tokenizer drops whitespace and encodes each word independently. Each
    distinct word is then encoded once, which gives the same ids several times faster.

    Returns `doc_id`, `piece` (0-based), `start` (token offset), `length` and `ids` (little-endian
    uint32). Every input row is treated as a document, even with a null or duplicate `doc_id`. A
    null or empty text produces only `end_id`. Other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _get_worker_encoder(
            broadcast, WordEncoder if by_words else TextEncoder
        )
        for batch in batches:
            yield _split_into_pieces(
                batch["doc_id"], encode(batch["text"]), max_tokens, end_id
            )

    use_small_batches(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    return texts.mapInArrow(tokenize, PIECE_SCHEMA)


class TextEncoder:
    """Encodes Arrow strings as lists of token ids."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self.ids(text) for text in texts.to_pylist()], pa.list_(pa.uint32())
        )

    def ids(self, text: str) -> np.ndarray:
        """Return the token ids of a single text."""
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)


class WordEncoder:
    """Like `TextEncoder`, but encodes word by word and caches the results without eviction."""

    def __init__(self, definition: str) -> None:
        self.encoder = TextEncoder(definition)
        self.encoder.tokenizer.add_tokens([AddedToken(WORD_BREAK, normalized=False)])
        self.break_id = self.encoder.tokenizer.token_to_id(WORD_BREAK)
        # Each word hashes to a cache slot that holds the offset and length of its ids in `pool`.
        self.hashes = np.zeros(MEMORY_WORDS, np.uint64)
        self.starts, self.lengths = np.zeros((2, MEMORY_WORDS), np.int32)
        self.pool = np.zeros(MEMORY_IDS, np.uint32)
        self.n_pooled = 0

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recalled(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _recalled(self, words: pa.Array) -> pa.ListArray:
        hashes = string_hashes(words)
        slots = hashes % MEMORY_WORDS
        is_cached = self.hashes[slots] == hashes
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)
        lengths = self.lengths[slots[hits]]
        cached_ids = _to_list_array(
            self.pool[concat_ranges(self.starts[slots[hits]], lengths)], lengths
        )
        new_ids = pa.concat_arrays(
            [cached_ids[:0], *self._encoded(words.take(misses).to_pylist())]
        )
        self._remember(hashes[misses], new_ids)
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.append(hits, misses))
        )

    def _remember(self, hashes: np.ndarray, word_ids: pa.ListArray) -> None:
        slots, indices = np.unique(hashes % MEMORY_WORDS, return_index=True)
        is_free = self.hashes[slots] == 0
        slots, indices = slots[is_free], indices[is_free]
        lengths = word_ids.value_lengths().to_numpy()[indices]
        start = self.n_pooled
        stop = self.n_pooled + lengths.sum()
        if stop <= MEMORY_IDS:
            self.pool[start:stop], self.n_pooled = (
                word_ids.take(indices).flatten(),
                stop,
            )
            self.hashes[slots], self.lengths[slots] = hashes[indices], lengths
            self.starts[slots] = start + np.cumsum(lengths) - lengths

    def _encoded(self, words: list[str]) -> Iterator[pa.ListArray]:
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            ids = self.encoder.ids(WORD_BREAK.join(["", *batch, ""]))
            breaks = np.flatnonzero(ids == self.break_id)
            yield _to_list_array(np.delete(ids, breaks), np.diff(breaks) - 1)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _get_worker_encoder(
    broadcast: Broadcast, kind: type
) -> Callable[[pa.Array], pa.ListArray]:
    """Return the worker's encoder, kept in the broadcast value to reuse its cache across tasks."""
    if "encoder" not in broadcast.value:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        broadcast.value["encoder"] = kind(broadcast.value["definition"])
    return broadcast.value["encoder"]


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, max_tokens: int, end_id: int
) -> pa.RecordBatch:
    lengths = ids.value_lengths().to_numpy().astype(np.int64)
    data = (
        np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), end_id)
        .astype("<u4")
        .tobytes()
    )
    counts = lengths // max_tokens + 1
    doc_indices = np.repeat(np.arange(len(ids)), counts)
    pieces = concat_ranges(np.zeros_like(counts), counts)
    sizes = np.minimum(lengths[doc_indices] + 1 - pieces * max_tokens, max_tokens)
    byte_ranges = itertools.pairwise([0, *(4 * np.cumsum(sizes)).tolist()])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": pieces.astype(np.int32),
            "start": pieces * max_tokens,
            "length": sizes,
            "ids": pa.array(
                [data[start:stop] for start, stop in byte_ranges], pa.binary()
            ),
        }
    )
