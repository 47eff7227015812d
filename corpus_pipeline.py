"""Training data pipeline: language filtering, document and substring deduplication, mixing, packing.

Each stage takes the session, the previous stage's output and the table directory. All stages but
the last preserve their input columns, including any extra ones. Empty input produces empty
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layover.llm import language, mixing, queries, repeats, simhash
from layover.llm.tables import (
    set_default_batch_size,
    read_table,
    checkpoint_to_storage,
    spread,
)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and keep those written mostly in one of the known languages.

    Texts that are null, empty or have no letters are dropped. Rows without ``lang`` are still classified.
    """
    set_default_batch_size(spark)
    return language.filter_by_language(
        spread(docs), language.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Exact duplicates collapse to one
    row, and all texts without words count as one cluster."""
    return simhash.drop_near_duplicates(
        spread(docs), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop documents that consist entirely of them.

    All other rows pass through unchanged, including those with null or empty text.
    """
    set_default_batch_size(spark)
    return repeats.remove_repeats(spread(docs), queries.REPEAT_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows to match the source weights, preserving ids. Null is treated as
    a separate source."""
    return mixing.mix_corpus(
        docs,
        mixing.round_robin_weights(queries.SOURCE_WEIGHTS),
        max_repeats=queries.MAX_REPEATS,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """List each row's power-of-two sequences, including duplicate rows. Null text counts as empty."""
    return queries.sequence_manifest(spread(docs))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
