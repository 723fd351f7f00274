"""Language identification using multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all training documents. The model is fitted on a bounded sample using
follow-the-regularised-leader (FTRL) with an elastic-net penalty (McMahan et al., "Ad Click Prediction: a View from
the Trenches", 2013), which leaves most weights exactly 0. A holdout split of the sample is then used for temperature
scaling (Guo et al., "On Calibration of Modern Neural Networks", 2017). Prediction is a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.chunks import (
    Batches,
    Columns,
    map_text_to_columns,
    sum_counts,
    iter_text_chunks,
)
from wardlens.llm.corpus import select_keyed_texts, sanitized_text
from wardlens.llm.sparse import SPARSE_COLUMNS, SparseRows
from wardlens.llm.training import SampleLimits, draw_sample

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 3
SLOT_BITS = 17
# Every Nth sampled text is held out from training for calibration.
CALIBRATION_INTERVAL = 8
# Each sampled text is augmented with an excerpt of up to this length, because short texts are the hardest to classify.
EXCERPT_CHARS = 64
MIN_UPDATES = 4000
TEMPERATURES = np.geomspace(0.05, 20, 121)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class FtrlConfig(NamedTuple):
    """FTRL hyperparameters: the per-weight learning rate ``alpha / (beta + gradient norm)`` and the L1/L2 penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


class LanguageIdModel(NamedTuple):
    """A fitted classifier. ``weights`` has one column per language and one row for each of the non-zero ``slots``."""

    languages: Sequence[str]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float


def fit_language_id(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(),
    ftrl: FtrlConfig = FtrlConfig(),
) -> LanguageIdModel:
    """Fit a classifier on ``text`` and ``lang``, using the rows that have a language label and at least one letter.

    The sample is balanced across languages. If no rows qualify, the model has no languages.
    """
    labelled_docs = docs.select(
        "doc_id", sanitized_text(), F.col("lang").cast("string")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    idf = _compute_idf(labelled_docs)
    sample = draw_sample(labelled_docs, "lang", limits, balanced=True)
    length = 4 + F.pmod(F.xxhash64("text_hash"), F.lit(EXCERPT_CHARS - 3))
    excerpt = F.substring(
        "text",
        1 + F.pmod("text_hash", F.greatest(F.length("text") - length, F.lit(1))),
        length,
    )
    texts = sample.select(
        "text_hash",
        "label",
        F.posexplode(F.array("text", excerpt)).alias("version", "text"),
    )
    examples = map_text_to_columns(
        texts, lambda chunk: tf_idf(chunk["text"], idf).to_arrow(), SPARSE_COLUMNS
    ).toArrow()
    examples = examples.sort_by([("text_hash", "ascending"), ("version", "ascending")])

    languages, labels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    features = SparseRows.from_arrow(examples)
    is_holdout = np.zeros(len(labels), bool)
    for language_idx in range(len(languages)):
        # A text and its excerpt are adjacent rows and stay in the same split.
        text_numbers = 1 + np.arange((labels == language_idx).sum()) // 2
        is_holdout[labels == language_idx] = text_numbers % CALIBRATION_INTERVAL == 0
    weights = train_ftrl(
        features.take(np.flatnonzero(~is_holdout)),
        labels[~is_holdout],
        len(languages),
        ftrl,
    )
    temperature = fit_temperature(
        features.take(np.flatnonzero(is_holdout)).dot(weights), labels[is_holdout]
    )
    slots = np.flatnonzero(weights.any(axis=1))
    return LanguageIdModel(languages.tolist(), idf, slots, weights[slots], temperature)


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Return each row's key, most likely language (``lang_pred``) and calibrated probability (``score``).

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model has no languages.
    Long texts are not truncated. Ties are broken by language name in ascending order. Duplicate rows each get the
    same result. Empty input produces empty output. Other columns are ignored.
    """

    def predict(chunk: pa.RecordBatch) -> Columns:
        if not model.languages:
            return {
                "lang_pred": [UNDETERMINED_LANGUAGE] * len(chunk),
                "score": np.zeros(len(chunk)),
            }
        features = tf_idf(chunk["text"], model.idf)
        dense_weights = np.zeros(1 << SLOT_BITS, np.float32)
        logits = np.empty((len(chunk), len(model.languages)))
        for language_idx, weights in enumerate(model.weights.T):
            dense_weights[model.slots] = weights
            logits[:, language_idx] = features.sum(
                dense_weights[features.slots] * features.weights
            )
        probabilities = np.exp(_log_softmax(logits / model.temperature))
        has_letter = pc.match_substring_regex(chunk["text"], r"\pL").to_numpy(
            zero_copy_only=False
        )
        return {
            "lang_pred": np.where(
                has_letter,
                np.array(model.languages, object)[logits.argmax(axis=1)],
                UNDETERMINED_LANGUAGE,
            ),
            "score": probabilities.max(axis=1) * has_letter,
        }

    return map_text_to_columns(
        select_keyed_texts(docs), predict, "lang_pred string, score double"
    )


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams of each text, after lowercasing it and padding both ends with a space."""
    lowercased = pc.utf8_lower(texts)
    code_points = np.frombuffer(
        "".join(f" {text} " for text in lowercased.to_pylist()).encode("utf-32-le"),
        np.uint32,
    )
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << SLOT_BITS,
        pc.utf8_length(lowercased).to_numpy() + 2,
    )
    hashes = np.ones(len(code_points), np.uint32)
    entries = []
    for offset in range(MAX_NGRAM_LENGTH):
        starts = slice(len(code_points) - offset)
        hashes = (hashes[starts] + code_points[offset:]) * _HASH_MULTIPLIER
        entries.append(
            (rows[starts] | hashes >> (32 - SLOT_BITS))[rows[starts] == rows[offset:]]
        )
    return SparseRows.count(np.concatenate(entries), SLOT_BITS, len(texts))


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors with sublinear (logarithmic) n-gram counts."""
    counts = count_ngrams(texts)
    weights = (1 + np.log(counts.weights)) * idf[counts.slots]
    return counts._replace(
        weights=weights / counts.spread(np.sqrt(counts.sum(weights**2)))
    )


def train_ftrl(
    features: SparseRows, labels: np.ndarray, n_classes: int, ftrl: FtrlConfig
) -> np.ndarray:
    """Return the weights per slot and class after one shuffled epoch, repeated as needed to reach ``MIN_UPDATES``."""
    linear_accum, squared_accum = np.zeros((2, 1 << SLOT_BITS, n_classes), np.float32)

    def compute_weights(linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        return (np.clip(linear, -ftrl.l1, ftrl.l1) - linear) / (
            (ftrl.beta + np.sqrt(squared)) / ftrl.alpha + ftrl.l2
        )

    order = np.random.default_rng(0).permutation(len(labels))
    for row in np.tile(order, -(-MIN_UPDATES // max(len(order), 1))):
        entries = slice(*features.bounds[row : row + 2])
        slots = features.slots[entries]
        values = features.weights[entries]
        linear, squared = linear_accum.take(slots, axis=0), squared_accum.take(
            slots, axis=0
        )
        weights = compute_weights(linear, squared)
        errors = np.exp(_log_softmax(values @ weights))
        errors[labels[row]] -= 1
        gradient = np.outer(values, errors)
        squared_accum[slots] = new_squared = squared + gradient**2
        linear_accum[slots] = (
            linear
            + gradient
            - (np.sqrt(new_squared) - np.sqrt(squared)) / ftrl.alpha * weights
        )
    return compute_weights(linear_accum, squared_accum)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the value in ``TEMPERATURES`` that minimises log loss, or 1 if there are no examples.

    Label smoothing with the total weight of one example prevents overconfidence when the sample has no errors.
    """
    if not len(labels):
        return 1.0
    targets = np.eye(logits.shape[1])[labels] + 1 / logits.size
    return float(
        min(
            TEMPERATURES,
            key=lambda temperature: -(
                targets * _log_softmax(logits / temperature)
            ).sum(),
        )
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_doc_frequencies(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(batches):
            yield np.append(
                np.bincount(
                    count_ngrams(chunk["text"]).slots, minlength=1 << SLOT_BITS
                ),
                len(chunk),
            )

    doc_counts = sum_counts(
        docs.select("text"), count_doc_frequencies, (1 << SLOT_BITS) + 1
    )
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)
