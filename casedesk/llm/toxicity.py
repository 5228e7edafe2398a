"""A toxicity classifier trained to avoid bias against texts that mention identity groups.

The model is a sparse logistic regression on word prefixes, which covers inflections of an insult.
Abuse often names groups, so a naive model learns that the names themselves are toxic. Here every
labelled sentence with an identity term is also scored with other terms substituted, and the squared
logit difference is added to the loss (counterfactual logit pairing, Garg et al., 2019).
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    lower,
    split,
    when,
    xxhash64,
)

from casedesk.llm.arrays import GOLDEN_GAMMA, chunk_slices, find_runs
from casedesk.llm.frames import (
    nondeterministic_arrow_udf,
    nest_rows,
    unnest_rows,
    use_small_batches,
)
from casedesk.llm.letters import WORD_BOUNDARY, LetterNormalizer
from casedesk.sources.scratch import workspace

# Neutral English identity terms. Each term is swapped with the others in the same tuple.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "heterosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("african", "american", "chinese", "european", "indian", "mexican"),
    ("immigrants", "refugees", "citizens", "locals"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

SENTENCE_END = r"[.!?\n]+"

# Word prefix lengths. The trailing boundary counts as a letter, so whole words are features too.
FEATURE_LENGTHS = range(3, 33)

# Flag bit in a feature hash: the feature is active only if it occurs at least twice in a text.
TWICE = 1

CHUNK_CHARACTERS = 1 << 18
SWEEPS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: sorted feature hashes, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 10.0,
    sparsity: float = 2.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 30_000,
    max_features: int = 1024,
) -> ToxicityModel:
    """Fit the model on the full `text` of documents whose `doc_id` has `toxic` 0 or 1 in `labels`.

    At most `max_examples` labels are used, sampled by a hash of the id. Spark selects the
    `max_features` most informative features, and only one bit per example and feature is collected
    to the driver. `fairness` is the weight of a sentence's counterfactual loss relative to an
    example's log loss; 0 disables it. `sparsity` is the weight of the L1 penalty.

    Other labels and null ids are ignored, null text is treated as empty, and examples are
    deduplicated by text and label. If either class is missing, all texts get the same score.
    """
    use_small_batches(docs.sparkSession)
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
    valid_labels = valid_labels.select("doc_id", col("toxic").cast("int"))
    sample = broadcast(
        valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(max_examples)
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    with workspace(docs.sparkSession, "toxicity") as store:
        examples = store(
            texts.join(sample, "doc_id").select("text", "toxic").distinct()
        )
        features = _select_features(examples, max_features)
        penalty = fairness * _swap_penalty(examples, features, identity_terms)
        packed = examples.mapInArrow(
            partial(_pack_feature_bits, features=features), "toxic int, bits binary"
        )
        table = packed.orderBy("bits", "toxic").limit(max_examples).toArrow()
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8)
    presence = np.unpackbits(
        bits.reshape(len(table), -(-len(features) // 8)).T, 0, len(features)
    )
    weights, bias = _fit(presence, table["toxic"].to_numpy(), penalty, sparsity)
    return ToxicityModel(features[weights != 0], weights[weights != 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (probability that the full `text` is toxic) and `predicted` (1 if score >= 0.5).

    All rows are returned, and existing columns with those names are replaced. A null or empty text
    has no features, so its score depends only on the intercept.
    """
    features = model.features
    weights = model.weights
    bias = model.bias

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = FeatureExtractor(features)
        for texts in batches:
            logits = [
                (rows * weights).sum(axis=1)
                for rows in extractor.presence(texts.to_pylist())
            ]
            yield pa.array(_sigmoid(np.concatenate(logits) + bias))

    use_small_batches(docs.sparkSession)
    scored = nest_rows(
        docs, score=nondeterministic_arrow_udf(score_batches, "double", "text")
    )
    return unnest_rows(
        scored, score=col("score"), predicted=(col("score") >= 0.5).cast("int")
    )


class FeatureExtractor:
    """Extracts hashed word prefixes from texts, or matches them against a sorted `vocabulary`."""

    def __init__(self, vocabulary: np.ndarray = np.zeros(0, np.int64)) -> None:
        self.spell = LetterNormalizer()
        self.wanted = vocabulary
        # Prefilter on the top hash bits, which rejects nearly all out-of-vocabulary features.
        self.plausible = np.zeros(1 << 18, bool)
        self.plausible[vocabulary >> 46] = True

    def features(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each prefix length, yield the text indices and hashes of all occurrences."""
        normalized = [self.spell(text) for text in texts]
        letters = np.concatenate(normalized)
        offsets = (
            np.flatnonzero(
                (letters[:-1] == WORD_BOUNDARY) & (letters[1:] != WORD_BOUNDARY)
            )
            + 1
        )
        ends = np.searchsorted(offsets, np.cumsum([len(text) for text in normalized]))
        text_indices = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
        hashes = np.zeros(len(offsets), np.uint64)
        for length in range(1, FEATURE_LENGTHS.stop):
            chars = letters[offsets]
            hashes = ((hashes ^ hashes >> np.uint64(32)) + chars) * GOLDEN_GAMMA
            if length in FEATURE_LENGTHS:
                yield text_indices, hashes.view(np.int64) & ~TWICE
            active = np.flatnonzero(chars != WORD_BOUNDARY)
            offsets = offsets[active] + 1
            text_indices = text_indices[active]
            hashes = hashes[active]

    def presence(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Yield the boolean feature matrix in chunks, with one row per text."""
        for rows in chunk_slices(
            [len(text or "") + 64 for text in texts], CHUNK_CHARACTERS
        ):
            counts = np.zeros((rows.stop - rows.start, len(self.wanted)), np.int32)
            for text_indices, hashes in self.features(
                [text or "" for text in texts[rows]]
            ):
                candidates = np.flatnonzero(self.plausible[hashes >> 46])
                for keys in (hashes[candidates], hashes[candidates] | TWICE):
                    columns = self.wanted.searchsorted(keys)
                    is_match = self.wanted.take(columns, mode="clip") == keys
                    np.add.at(
                        counts,
                        (text_indices[candidates][is_match], columns[is_match]),
                        1,
                    )
            yield counts > (self.wanted & TWICE)


def _select_features(examples: DataFrame, limit: int) -> np.ndarray:
    """Select the features with the highest information gain about the label."""
    n_total, n_toxic = examples.agg(count("*"), count_if(col("toxic") == 1)).first()
    counts = examples.mapInArrow(_count_features, "feature long, n long, k long")
    counts = counts.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    n, k = col("n"), col("k")
    conditional_entropy = _entropy(k, n) + _entropy(n_toxic - k, n_total - n)
    top_features = (
        counts.filter(n > 1).orderBy(conditional_entropy, "feature").limit(limit)
    )
    return np.sort(np.array([row.feature for row in top_features.collect()], np.int64))


def _entropy(toxic: Column, total: Column) -> Column:
    return -sum(
        when(n > 0, n * log(n / total)).otherwise(0.0) for n in (toxic, total - toxic)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    extractor = FeatureExtractor()
    for batch in batches:
        texts, toxic, tables = batch["text"].to_pylist(), batch["toxic"], []
        for rows in chunk_slices([len(text) for text in texts], CHUNK_CHARACTERS):
            text_indices, hashes = map(
                np.concatenate, zip(*extractor.features(texts[rows]))
            )
            order = np.argsort(hashes ^ text_indices)
            run_starts, run_lengths = find_runs(hashes[order], text_indices[order])
            for indices, bit in (
                (order[run_starts], 0),
                (order[run_starts[run_lengths > 1]], TWICE),
            ):
                labels = toxic[rows].take(text_indices[indices])
                tables.append(pa.table({"feature": hashes[indices] | bit, "k": labels}))
        grouped = pa.concat_tables(tables).group_by("feature", use_threads=False)
        counts = grouped.aggregate([("k", "count"), ("k", "sum")])
        yield from counts.rename_columns(["feature", "n", "k"]).to_batches()


def _pack_feature_bits(
    batches: Iterator[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    extractor = FeatureExtractor(features)
    for batch in batches:
        flags = extractor.presence(batch["text"].to_pylist())
        bits = [row.tobytes() for rows in flags for row in np.packbits(rows, axis=1)]
        yield pa.record_batch(
            {"toxic": batch["toxic"], "bits": pa.array(bits, pa.binary())}
        )


def _swap_penalty(
    examples: DataFrame, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> np.ndarray:
    """Build the matrix P where w'Pw sums each mention's mean squared logit change under swaps."""
    swaps = {
        term: [x for x in group if x != term]
        for group in identity_terms
        for term in group
    }

    def accumulate_penalty(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        extractor = FeatureExtractor(features)
        total = np.zeros((len(features), len(features)))
        for sentence in (
            text for batch in batches for text in batch["sentence"].to_pylist()
        ):
            terms = swaps.keys() & set(re.findall(r"\w+", sentence))
            # Repeat the sentence to also activate the features that require two occurrences.
            for term, text in product(terms, (sentence, f"{sentence} {sentence}")):
                swapped = [re.sub(rf"\b{term}\b", other, text) for other in swaps[term]]
                flags = np.concatenate(
                    list(extractor.presence([text, *swapped]))
                ).astype(float)
                changed = np.flatnonzero((flags[1:] != flags[0]).any(axis=0))
                delta = (flags[1:] - flags[0])[:, changed]
                total[np.ix_(changed, changed)] += (
                    delta.T @ delta / max(len(swapped), 1)
                )
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total.flat[cells]})

    sentences = examples.select(
        explode(split(lower("text"), SENTENCE_END)).alias("sentence")
    )
    sums = (
        sentences.mapInArrow(accumulate_penalty, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    penalty = np.zeros((len(features), len(features)))
    for cell, value in sums.collect():
        penalty.flat[cell] = round(value, 6)
    return penalty


def _fit(
    presence: np.ndarray, labels: np.ndarray, penalty: np.ndarray, sparsity: float
) -> tuple[np.ndarray, float]:
    """Minimize log loss + w'Pw + L1 by coordinate descent; `presence` has one row per feature.

    Features that are more strongly associated with one class get a smaller L1 penalty.
    """
    feature_rows = [np.flatnonzero(flags) for flags in presence]
    prior = (labels.sum() + 0.5) / (len(labels) + 1.5)
    bias = float(np.log(prior / (1 - prior)))
    toxic_rates = np.array(
        [(labels[rows].sum() + prior) / (len(rows) + 1) for rows in feature_rows]
    )
    l1_penalties = sparsity / (
        np.abs(np.log(toxic_rates / (1 - toxic_rates)) - bias) + 1e-9
    )

    weights = np.zeros(len(feature_rows))
    logits = np.full(len(labels), bias)
    for _ in range(SWEEPS):
        for feature in np.argsort(l1_penalties, kind="stable"):
            rows = feature_rows[feature]
            probs = _sigmoid(logits[rows])
            gradient = (probs - labels[rows]).sum() + 2 * penalty[feature] @ weights
            hessian = (probs * (1 - probs)).sum() + 2 * penalty[feature, feature] + 0.1
            target = weights[feature] - gradient / hessian
            target = np.sign(target) * max(
                abs(target) - l1_penalties[feature] / hessian, 0
            )
            step = np.clip(target - weights[feature], -2, 2)
            weights[feature] += step
            logits[rows] += step
        probs = _sigmoid(logits)
        step = np.clip(
            (labels - probs).sum() / ((probs * (1 - probs)).sum() + 1), -1, 1
        )
        bias, logits = bias + float(step), logits + step
    return weights, bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
