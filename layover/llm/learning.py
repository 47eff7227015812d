"""Shared utilities for the text classifiers: bounded training samples and softmax."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.llm.tables import checkpoint_to_storage

SAMPLE_HASH_RANGE = 1 << 52


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


def sample_excerpt(text: Column, max_chars: int) -> Column:
    """Return ``max_chars`` characters from a hash-derived offset, or the full text if it is shorter."""
    num_offsets = F.greatest(F.length(text) - max_chars + 1, F.lit(1))
    return F.substr(text, F.pmod(F.hash(text), num_offsets) + 1, F.lit(max_chars))


def stratified_sample(
    df: DataFrame, sample_hash: Column, per_stratum: int
) -> DataFrame:
    """Sample up to ``per_stratum`` distinct rows per ``stratum``, taking those with the smallest hashes.

    Rows are prefiltered on the map side, so only about twice the sample size is shuffled. The
    result does not depend on row order or partitioning.
    """
    fraction = 2 * per_stratum / F.count("*")
    thresholds = checkpoint_to_storage(
        df.groupBy("stratum").agg((fraction * SAMPLE_HASH_RANGE).alias("limit"))
    )
    hashed_rows = df.withColumn("draw", F.pmod(sample_hash, SAMPLE_HASH_RANGE)).join(
        thresholds, "stratum"
    )
    stratum_window = Window.partitionBy("stratum").orderBy("draw", *df.columns)
    return (
        hashed_rows.filter(F.col("draw") < F.col("limit"))
        .distinct()
        .withColumn("place", F.row_number().over(stratum_window))
        .filter(F.col("place") <= per_stratum)
        .select(*df.columns)
    )
