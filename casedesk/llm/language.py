"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar (+1/-1) vector. An n-gram's vector is the element-wise product
of its letter vectors, each rotated by its distance from the end. A text's profile is the sum of its
n-gram vectors, and a language's prototype is the sum of its text profiles. The predicted language
is the one with the highest cosine similarity. All sums use integers, so results do not depend on
partitioning.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from casedesk.llm.arrays import mix64, chunk_slices, find_runs
from casedesk.llm.frames import (
    nondeterministic_arrow_udf,
    nest_rows,
    unnest_rows,
    use_small_batches,
)
from casedesk.llm.letters import LetterNormalizer

UNDETERMINED = "und"

# Three 21-bit code points fit in one 64-bit integer.
NGRAM_SIZE = 3
LETTER_BITS = 21

# Training counts n-grams in chunks of this many characters before encoding them as vectors.
CHUNK_CHARACTERS = 1 << 21

# Bit counts are accumulated as uint8, so larger batches could overflow.
NGRAM_BATCH_SIZE = 255

# Prototypes are collected to the driver and broadcast, so their number is limited.
MAX_LANGUAGES = 2048


@dataclass(frozen=True)
class LanguageModel:
    """Trained model with one row of `prototypes` for each of the sorted `languages`."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int


def train_language_model(
    docs: DataFrame, dimensions: int = 2048, seed: int = 0
) -> LanguageModel:
    """Train one prototype per `lang` by summing the profiles of each row's full `text`.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    """
    if dimensions % 64 or dimensions < 64 * NGRAM_SIZE:
        raise ValueError(
            f"The dimensions must be a multiple of 64, from {64 * NGRAM_SIZE} on."
        )

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = HypervectorEncoder(dimensions, seed)
        sums: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(dimensions, np.int64)
        )
        for batch in batches:
            by_language = defaultdict(list)
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist()
            ):
                by_language[language].append(text)
            for language, texts in by_language.items():
                for chunk in chunk_slices(
                    [len(text) for text in texts], CHUNK_CHARACTERS
                ):
                    sums[language] += encoder.profile(*texts[chunk])
        for language, total in sums.items():
            if total.any():
                yield pa.record_batch({"lang": [language], "total": [total]})

    use_small_batches(docs.sparkSession)
    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    partial_sums = labelled.mapInArrow(sum_profiles, "lang string, total array<long>")
    totals = (
        partial_sums.select("lang", posexplode("total"))
        .groupBy("lang", "pos")
        .sum("col")
    )
    vectors = totals.groupBy("lang").agg(
        sort_array(collect_list(struct("pos", col("sum(col)").alias("value"))))["value"]
    )
    rows = vectors.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"More than {MAX_LANGUAGES} languages; is `lang` the right column?"
        )
    prototypes = np.array([vector for _, vector in rows], float).reshape(-1, dimensions)
    return LanguageModel(tuple(language for language, _ in rows), prototypes, seed)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, the full text's cosine similarity to that language's prototype.

    Returns every row, replacing existing columns with those names. Ties resolve to the first
    language, and negative similarities are clipped to 0. A text that is null or has no letters is
    labelled "und" with score 0, as is every text if the model has no languages.
    """
    prototypes = docs.sparkSession.sparkContext.broadcast(model.prototypes)
    labels = pa.array([*model.languages, UNDETERMINED])
    seed = model.seed

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = HypervectorEncoder(prototypes.value.shape[1], seed)
        unit_prototypes = prototypes.value / np.linalg.norm(
            prototypes.value, axis=1, keepdims=True
        )
        for batch in batches:
            profiles = (encoder.profile(text or "") for text in batch.to_pylist())
            best, scores = map(
                pa.array,
                zip(*(_nearest_prototype(p, unit_prototypes) for p in profiles)),
            )
            yield pa.StructArray.from_arrays(
                [labels.take(best), scores], ["lang", "score"]
            )

    use_small_batches(docs.sparkSession)
    prediction = nondeterministic_arrow_udf(
        predict, "lang string, score double", "text"
    )
    return unnest_rows(
        nest_rows(docs, guess=prediction),
        lang_pred=col("guess.lang"),
        score=col("guess.score"),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep, unchanged, rows whose text has letters and scores >= `min_score` in a known language."""
    predictions = identify_language(nest_rows(docs, text=col("text")), model)
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.filter(is_confident).select("row.*")


class HypervectorEncoder:
    """Encodes text using bit-packed bipolar vectors.

    Multiplication is XOR, and each rotation is a circular shift by 64 bits.
    """

    def __init__(self, dimensions: int, seed: int) -> None:
        self.dimensions, self.seed = dimensions, seed
        self.spell = LetterNormalizer()

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit words per letter, where a set bit represents -1."""
        n_words = self.dimensions // 64
        return mix64(
            (code_points[:, None] * n_words + np.arange(n_words)).view(np.uint64),
            self.seed,
        )

    def profile(self, *texts: str) -> np.ndarray:
        """Return the sum of the profile vectors of `texts`."""
        ngrams, weights = map(np.concatenate, zip(*map(self._grams, texts)))
        if len(texts) > 1:
            ngrams, inverse = np.unique(ngrams, return_inverse=True)
            weights = np.bincount(inverse, weights).astype(np.int64)
        order = np.argsort(weights)
        ngrams, weights = ngrams[order], weights[order]

        code_points = (
            ngrams >> LETTER_BITS * np.arange(NGRAM_SIZE)[:, None] & 2**LETTER_BITS - 1
        )
        encoded = pa.array(code_points.reshape(-1)).dictionary_encode()
        letter_ids = encoded.indices.to_numpy().reshape(NGRAM_SIZE, -1)
        vectors = self.letter_vectors(encoded.dictionary.to_numpy())
        rotated = [np.roll(vectors, shift, axis=1) for shift in range(NGRAM_SIZE)]

        negative_weights = np.zeros(self.dimensions, np.int64)
        starts, sizes = find_runs(weights, np.arange(len(ngrams)) // NGRAM_BATCH_SIZE)
        for start, size in zip(starts.tolist(), sizes.tolist()):
            factors = (
                r.take(x[start : start + size], axis=0)
                for r, x in zip(rotated, letter_ids)
            )
            bits = np.unpackbits(
                reduce(np.bitwise_xor, factors).view(np.uint8)
            ).reshape(size, -1)
            negative_weights += weights[start] * bits.sum(axis=0, dtype=np.uint8)
        return weights.sum() - 2 * negative_weights

    def _grams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams of a text, each weighted by the bit length of its count."""
        letters = self.spell(text).astype(np.int64)
        ngrams = np.sort(
            (letters[:-2] << LETTER_BITS | letters[1:-1]) << LETTER_BITS | letters[2:]
        )
        starts, counts = find_runs(ngrams)
        return ngrams[starts], np.frexp(counts)[1]


def _nearest_prototype(
    profile: np.ndarray, unit_prototypes: np.ndarray
) -> tuple[int, float]:
    """Return the nearest prototype's index and its cosine similarity, clipped to [0, 1].

    Returns `(len(unit_prototypes), 0.0)` if there are no prototypes or the profile is all zeros.
    """
    if not (len(unit_prototypes) and profile.any()):
        return len(unit_prototypes), 0.0
    similarities = (unit_prototypes * profile).sum(axis=1) / np.linalg.norm(profile)
    return int(similarities.argmax()), min(max(float(similarities.max()), 0.0), 1.0)
