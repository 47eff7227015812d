"""Language identification with a small byte-level convolutional network.

Texts are lowercased and split into fixed-length windows. Each window passes through a byte
embedding, convolution filters of several widths, global max pooling and a softmax output layer.
A text's probabilities are the mean over its windows, weighted by the number of letter bytes in
each.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.llm.batches import flatten_binary, sizes_to_offsets, slice_by_size
from layover.llm.learning import stratified_sample, sample_excerpt, softmax

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
# Bytes that can be part of a lowercase letter in UTF-8.
LETTER_BYTE_MASK = np.array([byte >= 128 or chr(byte).islower() for byte in range(256)])
MAX_LANGUAGES = 500

WINDOW_BYTES = 128
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 5)
WINDOWS_PER_BATCH = 64
BYTES_PER_BATCH = 1 << 20

EXCERPT_CHARACTERS = 512
# Short windows are harder to classify, so training on them makes the network reliable on short texts too.
TRAINING_BYTES = 32
TRAINING_BATCH_SIZE = 128
LEARNING_RATE = 0.02


def _lowercase_and_pad(text: bytes) -> bytes:
    return b" " + text.decode(errors="replace").lower().encode() + b" "


def _split_into_windows(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as zero-padded, fixed-length windows, plus the index of each text's first window."""
    normalised_texts = [_lowercase_and_pad(text) for text in texts]
    window_counts = [-(-len(text) // WINDOW_BYTES) for text in normalised_texts]
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES, b"\0")
        for text, count in zip(normalised_texts, window_counts)
    )
    return (
        np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES),
        sizes_to_offsets(window_counts)[:-1],
    )


def _extract_patches(embedded: np.ndarray, patch_size: int) -> np.ndarray:
    """Return a strided view of a (position, feature, window) array in which each patch holds
    ``patch_size`` features from consecutive positions."""
    num_positions, num_features, num_windows = embedded.shape
    return as_strided(
        embedded,
        (num_positions - patch_size // num_features + 1, patch_size, num_windows),
        embedded.strides,
    )


class ByteNetwork:
    """Byte-level CNN language classifier. Weights are randomly initialised and trained by ``fit``."""

    def __init__(self, languages: Sequence[str], filters: int = 16, seed: int = 0):
        self.languages = list(languages)
        self._random = np.random.default_rng(seed)

        def init_weights(rows: int, columns: int) -> np.ndarray:
            return (
                self._random.standard_normal((rows, columns), np.float32) / columns**0.5
            )

        self.embedding = init_weights(256, EMBEDDING_SIZE)
        self.banks = [
            init_weights(filters, width * EMBEDDING_SIZE) for width in FILTER_WIDTHS
        ]
        self.output = init_weights(len(languages), filters * len(FILTER_WIDTHS))
        self.bias = np.zeros(len(languages), np.float32)

    def _embedded(self, windows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(
            self.embedding.take(windows.T, axis=0).transpose(0, 2, 1)
        )

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        embedded = self._embedded(windows)
        pooled = np.concatenate(
            [
                (bank @ _extract_patches(embedded, bank.shape[1])).max(0)
                for bank in self.banks
            ]
        )
        return softmax((self.output @ pooled).T + self.bias)

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, *self.banks, self.output, self.bias]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as ``weights``."""
        embedded = self._embedded(windows)
        patches = [_extract_patches(embedded, bank.shape[1]) for bank in self.banks]
        activations = [
            bank @ bank_patches for bank, bank_patches in zip(self.banks, patches)
        ]
        pooled = np.concatenate([activation.max(0) for activation in activations])
        logit_grad = softmax((self.output @ pooled).T + self.bias)
        logit_grad[np.arange(len(labels)), labels] -= 1
        logit_grad /= len(labels)

        input_grad = np.zeros_like(embedded)
        bank_grads = []
        pooled_grads = np.split((logit_grad @ self.output).T, len(self.banks))
        for bank, bank_patches, activation, pooled_grad in zip(
            self.banks, patches, activations, pooled_grads
        ):
            activation_grad = np.zeros_like(activation)
            np.put_along_axis(
                activation_grad, activation.argmax(0)[None], pooled_grad[None], 0
            )
            bank_grads.append(
                (activation_grad @ bank_patches.transpose(0, 2, 1)).sum(0)
            )
            for offset, patch_grad in enumerate(
                np.split(bank.T @ activation_grad, bank.shape[1] // EMBEDDING_SIZE, 1)
            ):
                input_grad[offset : offset + len(patch_grad)] += patch_grad
        input_bytes = windows.T.ravel()
        embedding_grad = [
            np.bincount(input_bytes, input_grad[:, feature].ravel(), 256)
            for feature in range(EMBEDDING_SIZE)
        ]
        return [
            np.transpose(embedding_grad),
            *bank_grads,
            logit_grad.T @ pooled.T,
            logit_grad.sum(0),
        ]

    def fit(self, texts: Sequence[bytes], labels: np.ndarray, steps: int) -> None:
        """Train with Adam on random windows of the texts, sampling each language with equal probability."""
        data, offsets = flatten_binary(
            pa.array([_lowercase_and_pad(text) for text in texts], pa.binary())
        )
        sample_weights = 1 / np.bincount(labels)[labels]
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self.weights()] for _ in range(2)
        )
        for step in range(1, steps + 1):
            rows = self._random.choice(
                len(texts), TRAINING_BATCH_SIZE, p=sample_weights / sample_weights.sum()
            )
            sizes = np.minimum(
                self._random.integers(6, 2 * TRAINING_BYTES, len(rows)), TRAINING_BYTES
            )
            sizes = np.minimum(sizes, offsets[rows + 1] - offsets[rows])
            starts = self._random.integers(offsets[rows], offsets[rows + 1] - sizes + 1)
            positions = np.arange(TRAINING_BYTES)
            windows = data.take(starts[:, None] + positions, mode="clip") * (
                positions < sizes[:, None]
            )
            step_size = (
                LEARNING_RATE
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradients = self.gradients(windows, labels[rows])
            for weights, gradient, first_moment, second_moment in zip(
                self.weights(), gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    def text_probabilities(self, texts: Iterable[bytes]) -> np.ndarray:
        windows, text_offsets = _split_into_windows(texts)
        window_scores = np.empty((len(windows), len(self.languages)))
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            # Use a fixed batch shape so a window's floating-point rounding does not depend on other windows.
            batch = windows.take(
                np.arange(start, start + WINDOWS_PER_BATCH), axis=0, mode="clip"
            )
            letter_counts = (
                np.count_nonzero(LETTER_BYTE_MASK.take(batch), axis=1)[:, None] + 1e-9
            )
            weighted_probabilities = self.window_probabilities(batch) * letter_counts
            window_scores[start : start + WINDOWS_PER_BATCH] = weighted_probabilities[
                : len(windows) - start
            ]
        totals = np.add.reduceat(window_scores, text_offsets)
        return totals / totals.sum(1, keepdims=True)


def train_language_model(
    docs: DataFrame,
    texts_per_language: int = 1000,
    steps: int = 400,
    filters: int = 16,
    seed: int = 0,
) -> ByteNetwork:
    """Train a model on a bounded sample to predict ``lang`` from ``text``. Training is deterministic.

    The sample contains one excerpt per text, for up to ``texts_per_language`` texts per language.
    Rows with a null language or no letters are ignored, and duplicate rows count once. If no rows
    remain, the model has no languages. Increase ``filters`` and ``steps`` for dozens of languages.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string").alias("stratum"),
        sample_excerpt(F.col("text"), EXCERPT_CHARACTERS).alias("text"),
    )
    sample = stratified_sample(labelled, F.xxhash64("text"), texts_per_language)
    valid_sample = sample.filter(F.col("text").rlike(LETTER_PATTERN))
    row_limit = MAX_LANGUAGES * texts_per_language + 1
    examples = sorted(
        valid_sample.select("stratum", F.col("text").cast("binary"))
        .limit(row_limit)
        .collect()
    )
    languages = sorted({language for language, _ in examples})
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} different values")
    model = ByteNetwork(languages, filters, seed)
    if examples:
        labels = np.array([languages.index(language) for language, _ in examples])
        model.fit([bytes(text) for _, text in examples], labels, steps)
    return model


def predict_language(text: Column, model: ByteNetwork) -> Column:
    """Return a struct of the full text's most likely language, ``lang_pred``, and its probability, ``score``.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken by language name.
    """

    def classify(texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(texts.is_valid())
        texts = texts.drop_null()
        for chunk in slice_by_size(flatten_binary(texts)[1], BYTES_PER_BATCH):
            probabilities = model.text_probabilities(texts[chunk].to_pylist())
            predictions[valid_rows[chunk]], scores[valid_rows[chunk]] = (
                probabilities.argmax(1),
                probabilities.max(1),
            )
        predicted_languages = pa.array([*model.languages, UNDETERMINED]).take(
            predictions
        )
        return pa.StructArray.from_arrays(
            [predicted_languages, pa.array(scores)], ["lang_pred", "score"]
        )

    classifiable_text = F.when(
        text.rlike(LETTER_PATTERN) & F.lit(bool(model.languages)), text.cast("binary")
    )
    return F.arrow_udf(classify, "lang_pred string, score double")(classifiable_text)


def with_language(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns. See ``predict_language``."""
    prediction = predict_language(F.col("text"), model)
    return docs.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def filter_by_language(
    docs: DataFrame,
    model: ByteNetwork,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` (default: any) with a score of at least ``min_score``.

    Rows are returned unchanged. Texts that are null, empty or have no letters are always dropped.
    If the model has no languages, all other texts are kept unless ``languages`` is specified.
    """
    if not model.languages and languages is None:
        return docs.filter(F.col("text").rlike(LETTER_PATTERN))
    prediction = predict_language(F.col("text"), model)
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.filter(
        prediction.lang_pred.isin(sorted(allowed_languages))
        & (prediction.score >= min_score)
    )
