"""Queries that run the corpus operators with production settings on a directory of the standard tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.llm import (
    bit_slices,
    embedding_dedup,
    language,
    licenses,
    mixing,
    packing,
    quality,
    repeats,
    simhash,
)
from layover.llm.tables import read_table, spread

SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
REPEAT_BYTES = 200
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
MAX_SEQUENCE_LENGTH = 4096
QUANTISATION_SCALE = 64


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a document belongs to ``fold``, based on the CRC32 of its id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the same size as the corpus."""
    doc_sizes = mixing.count_document_words(spread(_read_documents(spark, data_dir)))
    thresholds = mixing.compute_mix_thresholds(
        doc_sizes, mixing.round_robin_weights(SOURCE_WEIGHTS), [1.0], MAX_REPEATS
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.with_copies(doc_sizes, thresholds).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, return the top 20 other vectors by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = bit_slices.build_index(vectors, QUANTISATION_SCALE)
    return bit_slices.search(index, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


TOP_INNER_PRODUCTS_SQL = """
WITH levels AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS levels
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.levels, c.levels)::BIGINT AS score
    FROM levels q JOIN levels c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return licenses.scan_licenses(spread(_read_documents(spark, data_dir)))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label, using a cosine similarity threshold of 0.98."""
    return embedding_dedup.cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate cluster."""
    clusters = simhash.cluster_by_simhash(
        spread(_read_documents(spark, data_dir)), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(3, 1)
    model = language.train_language_model(docs.filter(~held_out))
    predictions = language.with_language(spread(docs), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def sequence_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return each chunk's position, with a checksum in place of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks = packing.tokenize_and_chunk(docs, path, END_ID, MAX_SEQUENCE_LENGTH)
    manifest = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    # Each sequence holds exactly one chunk, so the offset is always 0.
    return packing.assign_sequence_ids(manifest).withColumn(
        "offset", F.lit(0).cast("long")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks of all documents with their sequence ids."""
    return sequence_manifest(spread(_read_documents(spark, data_dir)))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated-substring coverage and a SHA-256 digest of the remaining text."""
    docs = spread(_read_documents(spark, data_dir)).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return repeats.with_repeated_spans(docs, REPEAT_BYTES).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(repeats.remove_spans(F.col("text"), F.col("spans")), 256).alias(
            "kept_sha256"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(4, 2)
    model = quality.train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return quality.with_quality(spread(docs), model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
