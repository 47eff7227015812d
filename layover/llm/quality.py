"""A quality classifier based on supervised subword embeddings (Joulin et al., 2016).

The features are words, word bigrams and character n-grams within words. Each feature is hashed to
a learned embedding, the embeddings are averaged, and a softmax gives the probability of high
quality. Case and punctuation are preserved because they are strong signals of low-quality text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.llm.batches import flatten_binary, sizes_to_offsets, slice_by_size
from layover.llm.learning import stratified_sample, sample_excerpt, softmax

BUCKET_BITS = 17
# Sentinel bucket for invalid features, such as an n-gram that spans two words.
PADDING_BUCKET = 1 << BUCKET_BITS
NGRAM_SIZES = (3, 4)
EMBEDDING_SIZE = 8
EXCERPT_CHARACTERS = 1500
LEARNING_RATE = 0.1

# Longer texts are split into chunks of this size, and each chunk boundary acts as a space.
CHUNK_CHARACTERS = 1 << 18
CHARACTERS_PER_BATCH = 1 << 15
BYTES_PER_BATCH = 1 << 20
SPACE = ord(" ")
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * HASH_MULTIPLIER
    values ^= values >> 15
    return values


def _hash_to_buckets(hashes: np.ndarray, valid: np.ndarray | bool = True) -> np.ndarray:
    return np.where(
        valid, hashes * HASH_MULTIPLIER >> (32 - BUCKET_BITS), PADDING_BUCKET
    )


def features(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated hash buckets of all texts and the per-text offsets, for each feature type.

    Whitespace and control characters separate words and act as a single word boundary marker.
    """
    offsets = sizes_to_offsets([len(text) + 2 for text in texts])
    joined = f" {'  '.join(texts)} " + " " * max(NGRAM_SIZES)
    characters = np.maximum(np.frombuffer(joined.encode("utf-32-le"), "<u4"), SPACE)
    is_word_char = characters != SPACE

    ngrams = characters
    within_word = np.ones(len(characters), bool)
    for size in range(2, max(NGRAM_SIZES) + 1):
        ngrams = _mix_bits(ngrams[:-1]) + characters[size - 1 :]
        if size > 2:
            within_word = within_word[: len(ngrams)] & is_word_char[size - 2 : -1]
        if size in NGRAM_SIZES:
            yield _hash_to_buckets(ngrams, within_word), offsets
        if size == 3:
            trigrams = _mix_bits(ngrams) * within_word

    # A word's hash is the sum of its trigram hashes.
    starts = np.flatnonzero(is_word_char[1:] > is_word_char[:-1])
    word_hashes = np.add.reduceat(trigrams, starts, dtype=np.uint32)
    word_offsets = np.searchsorted(starts, offsets)
    yield _hash_to_buckets(word_hashes), word_offsets
    # A bigram's hash is the difference of its word hashes, so all repeated-word bigrams share one embedding.
    has_previous = np.ones(len(word_hashes) + 1, bool)
    has_previous[word_offsets] = False
    yield _hash_to_buckets(
        word_hashes - np.roll(word_hashes, 1), has_previous[:-1]
    ), word_offsets


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values[: offsets[-1]], offsets[:-1][non_empty])
    return sums


def _iter_feature_bags(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for row_slice in slice_by_size(
        sizes_to_offsets([len(text) for text in texts]), CHARACTERS_PER_BATCH
    ):
        feature_groups = list(features(texts[row_slice]))
        for row in range(row_slice.stop - row_slice.start):
            row_buckets = np.concatenate(
                [
                    buckets[offsets[row] : offsets[row + 1]]
                    for buckets, offsets in feature_groups
                ]
            )
            buckets, counts = np.unique(
                row_buckets[row_buckets != PADDING_BUCKET], return_counts=True
            )
            yield buckets, (counts / counts.sum()).astype(np.float32)


class SubwordClassifier:
    """Feature embeddings with a linear output layer. An untrained model scores every text 0.5."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self.vectors = np.zeros((PADDING_BUCKET, EMBEDDING_SIZE), np.float32)
        self.output = (
            self._random.standard_normal((2, EMBEDDING_SIZE), np.float32)
            / EMBEDDING_SIZE**0.5
        )
        self.bias = np.zeros(2, np.float32)

    def fit(self, texts: Sequence[str], labels: Sequence[int], updates: int) -> None:
        """Train with SGD on cross-entropy loss, using one text per update and linear learning rate decay."""
        bags = list(_iter_feature_bags(texts))
        epochs = [
            self._random.permutation(len(bags)) for _ in range(-(-updates // len(bags)))
        ]
        for step, row in enumerate(np.concatenate(epochs)[:updates]):
            buckets, weights = bags[row]
            vectors = self.vectors.take(buckets, axis=0)
            mean = weights @ vectors
            error = softmax(self.output @ mean + self.bias)
            error[labels[row]] -= 1
            error *= LEARNING_RATE * (1 - step / updates)
            # Scale the update so that the change in the mean embedding is independent of the feature count.
            self.vectors[buckets] = vectors - np.outer(
                weights / (weights @ weights), error @ self.output
            )
            self.output -= 0.1 * np.outer(error, mean)
            self.bias -= 0.1 * error

    def margins(self) -> tuple[np.ndarray, float]:
        """Return the log-odds contributions of each bucket and the bias. The output layer is linear, so
        it can be applied before the embeddings are averaged, and tasks need only one scalar per bucket.
        """
        return self.vectors @ (self.output[1] - self.output[0]), float(
            self.bias[1] - self.bias[0]
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 5000,
    updates: int = 10_000,
    seed: int = 0,
) -> SubwordClassifier:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from ``text``, joined on ``doc_id``.

    Training is deterministic and uses excerpts from at most ``max_texts`` labelled texts, sampled
    uniformly so that the scores reflect the class distribution. Null, invalid and unmatched labels
    are ignored. Rows are deduplicated, and conflicting labels for a document are both kept.
    """
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.select(
        "doc_id", F.col("quality").cast("int"), F.isnull("quality").alias("stratum")
    )
    sampled_labels = F.broadcast(
        stratified_sample(valid_labels, F.xxhash64("doc_id"), max_texts)
    )
    text = (
        sample_excerpt(F.coalesce("text", F.lit("")), EXCERPT_CHARACTERS)
        .cast("binary")
        .alias("text")
    )
    sample = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("doc_id", text, "quality")
    )
    deduplicated = sample.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    examples = sorted(
        {(bytes(row.text), row.quality) for row in deduplicated.collect()}
    )
    model = SubwordClassifier(seed)
    if examples:
        texts, targets = zip(*examples)
        model.fit([text.decode(errors="replace") for text in texts], targets, updates)
    return model


def quality_score(text: Column, model: SubwordClassifier) -> Column:
    """Return the probability that a text is high quality, based on its full content.

    Null, empty and whitespace-only texts have no features, so their score depends only on the
    model's bias.
    """
    margins, bias = model.margins()

    def score(texts: pa.Array) -> pa.Array:
        # Store margins in the real part and feature counts in the imaginary part to share one lookup and sum.
        lookup = np.append(margins + 1j, 0).astype(np.complex128)
        totals = np.zeros(len(texts), np.complex128)
        for row_slice in slice_by_size(flatten_binary(texts)[1], BYTES_PER_BATCH):
            row_indices, chunks = [], []
            for row, raw_bytes in enumerate(
                texts[row_slice].to_pylist(), row_slice.start
            ):
                decoded = (raw_bytes or b"").decode(errors="replace")
                for start in range(0, len(decoded), CHUNK_CHARACTERS):
                    row_indices.append(row)
                    chunks.append(decoded[start : start + CHUNK_CHARACTERS])
            for chunk_slice in slice_by_size(
                sizes_to_offsets([len(chunk) for chunk in chunks]), CHARACTERS_PER_BATCH
            ):
                sums = [
                    _segment_sums(lookup.take(buckets), offsets)
                    for buckets, offsets in features(chunks[chunk_slice])
                ]
                np.add.at(totals, row_indices[chunk_slice], sum(sums))
        log_odds = totals.real / np.maximum(totals.imag, 1) + bias
        return pa.array(
            softmax(np.column_stack([np.zeros_like(log_odds), log_odds]))[:, 1]
        )

    return F.arrow_udf(score, "double")(text.cast("binary"))


def with_quality(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add or replace the ``score`` column. See ``quality_score``."""
    return docs.withColumn("score", quality_score(F.col("text"), model))
