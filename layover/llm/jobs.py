"""Corpus jobs that read and write Parquet tables. Each is a subcommand of ``python -m layover.llm``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from layover.llm import (
    bit_slices,
    embedding_dedup,
    language,
    licenses,
    mixing,
    packing,
    quality,
    quotations,
    repeats,
    simhash,
)
from layover.llm.tables import checkpoint_to_storage, spread


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spread(spark.read.parquet(path))


def filter_languages(
    spark: SparkSession,
    docs_path: str,
    training_path: str,
    output_path: str,
    languages: Sequence[str] = (),
    min_score: float = 0.5,
) -> DataFrame:
    """Train a language classifier on a (text, lang) table and filter documents by language and confidence."""
    model = language.train_language_model(spark.read.parquet(training_path))
    return checkpoint_to_storage(
        language.filter_by_language(
            _read_parquet(spark, docs_path), model, min_score, languages or None
        ),
        output_path,
    )


def score_quality(
    spark: SparkSession, docs_path: str, labels_path: str, output_path: str
) -> DataFrame:
    """Train a quality classifier on the labelled documents and score all documents."""
    model = quality.train_quality_model(
        spark.read.parquet(docs_path), spark.read.parquet(labels_path)
    )
    return checkpoint_to_storage(
        quality.with_quality(_read_parquet(spark, docs_path), model), output_path
    )


def scan_licenses(
    spark: SparkSession, docs_path: str, output_path: str, min_dice: float = 0.8
) -> DataFrame:
    """Detect the licenses declared in each document."""
    return checkpoint_to_storage(
        licenses.scan_licenses(_read_parquet(spark, docs_path), min_dice=min_dice),
        output_path,
    )


def drop_near_duplicates(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping one per near-duplicate cluster."""
    return checkpoint_to_storage(
        simhash.drop_near_duplicates(
            _read_parquet(spark, docs_path), shingle_words, max_distance
        ),
        output_path,
    )


def remove_repeats(
    spark: SparkSession, docs_path: str, output_path: str, min_bytes: int = 200
) -> DataFrame:
    """Remove long substrings that occur more than once in the corpus."""
    return checkpoint_to_storage(
        repeats.remove_repeats(_read_parquet(spark, docs_path), min_bytes), output_path
    )


def group_embeddings(
    spark: SparkSession,
    vectors_path: str,
    output_path: str,
    min_cosine: float = 0.98,
    within: str | None = None,
) -> DataFrame:
    """Cluster vectors by cosine similarity and mark one per cluster to keep."""
    return checkpoint_to_storage(
        embedding_dedup.cluster_embeddings(
            spark.read.parquet(vectors_path), min_cosine, within
        ),
        output_path,
    )


def index_vectors(
    spark: SparkSession, vectors_path: str, index_path: str, scale: float = 64
) -> None:
    """Build and store a bit-sliced index of quantised vectors."""
    bit_slices.build_index(spark.read.parquet(vectors_path), scale, path=index_path)


def search_vectors(
    spark: SparkSession,
    index_path: str,
    queries_path: str,
    output_path: str,
    k: int = 20,
) -> DataFrame:
    """Search a stored index for each query vector's top-k neighbors by inner product."""
    return checkpoint_to_storage(
        bit_slices.search(
            spark.read.parquet(index_path), spark.read.parquet(queries_path), k
        ),
        output_path,
    )


def format_chats(
    spark: SparkSession, messages_path: str, output_path: str, turns_per_part: int = 64
) -> DataFrame:
    """Thread messages by their quoted text and write them as chats with the quotes removed."""
    turns = quotations.link_conversations(_read_parquet(spark, messages_path))
    return checkpoint_to_storage(
        quotations.format_chats(turns, turns_per_part), output_path
    )


def mix_sources(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    weights: Sequence[str],
    budget: float = 1.0,
    max_repeats: int = 3,
) -> DataFrame:
    """Downsample or upsample documents to match target source weights, given as source=weight."""
    source_weights = {
        source: float(weight)
        for source, _, weight in (entry.rpartition("=") for entry in weights)
    }
    mixed_docs = mixing.mix_corpus(
        spark.read.parquet(docs_path),
        mixing.weights_by_name(source_weights),
        budget,
        max_repeats,
    )
    return checkpoint_to_storage(mixed_docs, output_path)


def pack_sequences(
    spark: SparkSession,
    docs_path: str,
    tokenizer_path: str,
    end_id: int,
    output_path: str,
    longest: int = 4096,
) -> None:
    """Tokenize documents, split them into chunks of power-of-two length and write one directory per length."""
    packing.write_buckets(
        packing.tokenize_and_chunk(
            _read_parquet(spark, docs_path), tokenizer_path, end_id, longest
        ),
        output_path,
    )
