"""Language identification.

The byte n-grams of a text's words are hashed to rows of an embedding table, the rows are averaged, and a
linear softmax predicts the language (Joulin et al., "Bag of tricks for efficient text classification",
2017). Stochastic gradient descent fits both layers on a bounded sample. Held-out examples then
calibrate the softmax temperature and the score threshold below which a prediction is rejected.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    least,
    lit,
    octet_length,
    regexp_like,
    row_number,
    xxhash64,
)

from roadzones.llm import arrays
from roadzones.llm.jobs import materialise_step, use_small_batches
from roadzones.llm.stored_models import StoredModel

UNDETERMINED = "und"

MAX_PER_LANGUAGE = 1000
MAX_FEATURES = 24_000_000
TARGET_PRECISION = 0.995

NGRAM_BYTES = (1, 2, 3, 4)
BUCKET_BITS = 16
DIMENSIONS = 16
EPOCHS = 4

_LEARNING_RATE = 0.2
_CALIBRATION_STRIDE = 5
_MAX_EXAMPLES = 200_000
_CACHE_CHUNK_BYTES = 1 << 16
_AT_ONCE = 8

# Lower-cases ASCII letters and maps other ASCII to a space, the word separator. Non-ASCII bytes are unchanged.
_ASCII_FOLD_TABLE = bytes(
    ord(chr(b).lower()) if chr(b) in string.ascii_letters else 32 if b < 128 else b
    for b in range(256)
)


def _hash_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk, yield the hash bucket for every n-gram length and position, and the texts' offsets in the chunk.

    A subword may start or end with the space next to its word, but never spans two words. Positions
    without a valid subword get bucket 0.
    """
    data, offsets = arrays.to_byte_buffers(texts)
    data = np.insert(
        np.frombuffer(data.tobytes().translate(_ASCII_FOLD_TABLE), np.uint8),
        np.repeat(offsets, 2)[1:-1],
        32,
    )
    offsets = offsets + 2 * np.arange(len(offsets))
    windows = arrays.sliding_uint64(data)
    non_space = np.append(data != 32, np.zeros(8, bool))
    for start in range(0, len(data), 2 * _CACHE_CHUNK_BYTES):
        end = min(start + 2 * _CACHE_CHUNK_BYTES, len(data))
        lookahead = [non_space[start + step : end + step] for step in range(8)]
        buckets = np.empty((len(NGRAM_BYTES), end - start), np.int64)
        for row, n in enumerate(NGRAM_BYTES):
            within_word = (
                np.logical_and.reduce(lookahead[1 : n - 1])
                if n > 2
                else lookahead[0] | lookahead[n - 1]
            )
            hashes = (
                windows[start:end] & arrays.LOW_BYTE_MASKS[n]
            ) * arrays.GOLDEN_GAMMA >> (64 - BUCKET_BITS)
            buckets[row] = np.maximum(hashes.view(np.int64), 1) * within_word
        yield buckets, offsets.clip(start, end) - start


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each example's distinct subword ``buckets`` and their relative frequencies (``shares``)."""
    for rows in (
        batch[start : start + _AT_ONCE]
        for batch in batches
        for start in range(0, len(batch), _AT_ONCE)
    ):
        counts = np.zeros((len(rows), 1 << BUCKET_BITS), np.int64)
        for buckets, offsets in _hash_subwords(rows["text"]):
            np.add.at(
                counts.ravel(),
                (
                    arrays.offsets_to_row_indices(offsets) << BUCKET_BITS | buckets
                ).ravel(),
                1,
            )
        counts[:, 0] = 0
        example, bucket = np.nonzero(counts)
        offsets = np.searchsorted(example, np.arange(len(rows) + 1))
        freqs = (counts[example, bucket] / counts.sum(axis=1)[example]).astype(
            np.float32
        )
        features = {
            "buckets": arrays.pack_binary(bucket.astype(np.uint16), offsets),
            "shares": arrays.pack_binary(freqs, offsets),
        }
        yield pa.record_batch({"lang": rows["lang"], "turn": rows["turn"], **features})


def _has_letter(text: Column | str) -> Column:
    return coalesce(regexp_like(text, lit(r"\p{L}")), lit(False))


def _sample_examples(
    docs: DataFrame, max_per_language: int, max_features: int
) -> pa.Table:
    """Sample examples round-robin across languages, ordered by text hash, until either limit is reached."""
    valid_docs = docs.select("lang", "text").filter(
        col("lang").isNotNull() & _has_letter("text")
    )
    valid_docs = valid_docs.withColumn("draw", xxhash64("text"))
    feature_bound = least(
        (octet_length("text").cast("bigint") + 2) * len(NGRAM_BYTES),
        lit(1 << BUCKET_BITS),
    )
    distinct_docs = materialise_step(
        valid_docs.select("lang", "draw", feature_bound.alias("features")).distinct()
    )
    # First downsample each large language by hash to about twice its quota, so that no task sorts all its rows.
    fractions = materialise_step(
        distinct_docs.groupBy("lang").agg(
            (2 * max_per_language / count("*")).alias("share")
        )
    )
    candidates = distinct_docs.join(fractions, "lang").filter(
        col("draw") / 2.0**64 + 0.5 <= col("share")
    )
    ranked = candidates.withColumn(
        "turn", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ).drop("share")
    top_ranked = (
        ranked.filter(col("turn") <= max_per_language)
        .orderBy("turn", "lang")
        .limit(_MAX_EXAMPLES)
        .toArrow()
    )
    selected = top_ranked.filter(
        np.cumsum(top_ranked["features"].to_numpy()) <= max_features
    ).drop_columns("features")

    examples = valid_docs.join(
        broadcast(docs.sparkSession.createDataFrame(selected)), ["lang", "draw"]
    )
    examples = examples.groupBy("lang", "turn").agg(F.min("text").alias("text"))
    features = examples.mapInArrow(
        _count_subwords, "lang string, turn int, buckets binary, shares binary"
    )
    return features.toArrow().sort_by([("turn", "ascending"), ("lang", "ascending")])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_sgd(
    examples: list[tuple[np.ndarray, np.ndarray, int]], n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Train the embeddings and the output layer, one example per step, with a linearly decaying learning rate."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, n_languages)).astype(
        np.float32
    )
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(EPOCHS)])
    for step, index in enumerate(order):
        buckets, freqs, label = examples[index]
        learning_rate = _LEARNING_RATE * (1 - step / len(order))
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        error = _softmax(mean @ output)
        error[label] -= 1
        # Scale the update so that it moves the mean embedding equally far for short and long texts.
        embeddings[buckets] = vectors - np.outer(
            freqs * (learning_rate / (freqs @ freqs)), output @ error
        )
        output -= learning_rate / (1 + mean @ mean) * np.outer(mean, error)
    return embeddings, output


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, precision: float
) -> tuple[float, float]:
    """Return the temperature that minimises log loss, and the lowest score threshold that achieves ``precision``."""
    if not len(labels):
        return 1.0, 0.0
    # Smooth the labels by the weight of one example; otherwise perfect accuracy would push every score to 1.
    targets = (np.eye(logits.shape[1])[labels] * len(labels) + 1 / logits.shape[1]) / (
        len(labels) + 1
    )
    temperature = min(
        np.geomspace(0.1, 10, 81),
        key=lambda t: -(targets * np.log(_softmax(logits / t) + 1e-300)).sum(),
    )

    scores = _softmax(logits / temperature).max(axis=1)
    order = np.argsort(-scores)
    n_correct = np.cumsum(logits.argmax(axis=1)[order] == labels[order])
    accepted = scores[order][n_correct >= precision * np.arange(1, len(labels) + 1)]
    return float(temperature), float(min(accepted.min(initial=1), precision))


@dataclass(frozen=True)
class LanguageModel(StoredModel):
    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float
    reject_below: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_per_language: int = MAX_PER_LANGUAGE,
        max_features: int = MAX_FEATURES,
        precision: float = TARGET_PRECISION,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` of a sample, holding out every fifth example for calibration.

        The sample consists of full texts, at most ``max_per_language`` per language, with at most
        ``max_features`` subword counts of six bytes each in total. Rows with a NULL ``lang`` or no letters are
        skipped, and duplicate texts count once. With no examples, the model predicts every text as undetermined.
        """
        use_small_batches(docs.sparkSession)
        sample = _sample_examples(docs, max_per_language, max_features)
        languages, labels = np.unique(
            np.array(sample["lang"].to_pylist(), object), return_inverse=True
        )
        languages = tuple(languages) or (UNDETERMINED,)
        buckets, offsets = arrays.unpack_binary(sample["buckets"], np.uint16)
        freqs, _ = arrays.unpack_binary(sample["shares"], np.float32)
        examples = [
            (buckets[start:end], freqs[start:end], label)
            for (start, end), label in zip(pairwise(offsets), labels)
        ]

        is_holdout = sample["turn"].to_numpy() % _CALIBRATION_STRIDE == 0
        embeddings, output = _train_sgd(
            [examples[index] for index in np.flatnonzero(~is_holdout)], len(languages)
        )
        logits = [
            examples[index][1] @ embeddings[examples[index][0]] @ output
            for index in np.flatnonzero(is_holdout)
        ]
        return cls(
            languages,
            embeddings,
            output,
            *_calibrate(np.array(logits, float), labels[is_holdout], precision),
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``lang``, its ``score`` from 0 to 1, and a low-score ``rejected`` flag.

        The prediction uses the full text at any length, and no other column or row. A text that is NULL or has
        no letters is ``und``, with score 0, and is rejected. Ties go to the language whose name sorts first.
        """
        # Both layers are linear, so averaging per-bucket logits is equivalent to averaging the embeddings.
        bucket_logits = np.ascontiguousarray(
            (self.embeddings @ self.output / self.temperature).T
        )
        languages = np.array([*self.languages, UNDETERMINED], object)
        reject_below = self.reject_below

        def predict_proba(texts: pa.Array) -> np.ndarray:
            sums = np.zeros((len(bucket_logits), len(texts)))
            counts = np.zeros(len(texts))
            for buckets, offsets in _hash_subwords(texts):
                sums += [
                    arrays.row_sums(
                        logits.take(buckets).sum(axis=0), offsets, np.float64
                    )
                    for logits in bucket_logits
                ]
                counts += arrays.row_sums(np.count_nonzero(buckets, axis=0), offsets)
            return _softmax((sums / counts.clip(1)).T)

        def identify(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            probs = np.vstack(
                [
                    predict_proba(texts[chunk])
                    for chunk in arrays.slice_by_text_bytes(texts, _CACHE_CHUNK_BYTES)
                ]
            )
            predictions = languages[np.where(has_letter, probs.argmax(axis=1), -1)]
            scores = probs.max(axis=1) * (predictions != UNDETERMINED)
            fields = [
                pa.array(predictions, pa.string()),
                scores,
                (scores < reject_below) | (scores == 0),
            ]
            return pa.StructArray.from_arrays(fields, ["lang", "score", "rejected"])

        return arrow_udf(identify, "lang string, score double, rejected boolean")(
            text, _has_letter(text)
        )
