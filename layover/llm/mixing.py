"""Mix sources to target weights using hash thresholds and DataFrame operations only.

Each document gets a deterministic sample hash from its id. A source's target is split into full
passes and a remainder, which is filled by the documents whose hash is below a threshold. The
threshold comes from a histogram of tokens by source and hash bucket, refining only the bucket that
contains it. Documents are never sorted or collected by source, so source skew adds no cost.

The hashes do not depend on the budget, so a smaller mix is always a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.llm.tables import checkpoint_to_storage

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def weights_by_name(
    weights: Mapping[str | None, float], otherwise: float = 0.0
) -> Column:
    """Look up each source's weight by name, defaulting to ``otherwise``."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(float(otherwise)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def _sample_hash(seed: Column | int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id"), 64 - SAMPLE_HASH_BITS
    )


def _allocate_budgets(
    source_sizes: DataFrame, weight: Column, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Allocate each budget by weight, redistributing whatever exceeds a source's capacity.

    Returns one row per source and budget. This is water-filling: as the level (tokens per unit of
    weight) rises, sources reach capacity in a known order. Assuming that any prefix of that order
    is at capacity gives a lower bound on the level, and the largest bound is the actual level.
    """
    sources = source_sizes.select(
        "*",
        F.greatest(weight.cast("double"), F.lit(0.0)).alias("weight"),
        F.sum("source_size").over(Window.partitionBy()).alias("corpus_size"),
    )
    sources = sources.withColumn(
        "budget", F.explode(F.lit([float(budget) for budget in set(budgets)]))
    )
    capacity = F.when(
        F.col("weight") > 0, F.col("source_size") * max_repeats
    ).otherwise(0)
    fill_window = Window.partitionBy("budget").orderBy(
        F.try_divide(capacity, "weight"), "source"
    )
    prior_capacity = (
        F.sum(capacity).over(fill_window.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    prior_weight = F.sum("weight").over(
        fill_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("weight")
    remaining_weight = F.greatest(
        F.sum("weight").over(Window.partitionBy("budget")) - prior_weight, "weight"
    )
    bound = F.when(
        F.col("weight") > 0,
        (F.col("budget") * F.col("corpus_size") - prior_capacity) / remaining_weight,
    )
    level = F.coalesce(F.max("bound").over(Window.partitionBy("budget")), F.lit(0.0))
    return sources.withColumn("bound", bound).select(
        "source",
        "budget",
        "source_size",
        F.least(capacity, level * F.col("weight")).alias("target"),
    )


def _build_histogram(hashed_docs: DataFrame, shift: int) -> DataFrame:
    return hashed_docs.groupBy(
        "origin", F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("tokens"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )


def _refine_searches(searches: DataFrame, histogram: DataFrame) -> DataFrame:
    """Narrow each search to the first sub-bucket where the cumulative token count exceeds ``rest``."""
    sub_buckets = histogram.withColumn("within", F.shiftright("bucket", BUCKET_BITS))
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("origin", "plan").orderBy("bucket")
    ) - F.col("tokens")
    return (
        searches.select("origin", "plan", "rest", F.col("bucket").alias("within"))
        .join(sub_buckets, ["origin", "within"])
        .withColumn("rest", F.col("rest") - prior_tokens)
        .filter((F.col("rest") >= 0) & (F.col("rest") < F.col("tokens")))
    )


def compute_mix_thresholds(
    doc_sizes: DataFrame,
    weight: Column,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute one mix plan per budget, where a budget is a fraction of the total token count.

    ``doc_sizes`` has ``doc_id``, ``source`` and ``size``, and is read twice. ``weight`` is an
    expression over ``source``. The result has one row per ``source`` and ``budget``, with
    ``source_size``, ``target``, the number of full ``passes`` and the hash ``threshold`` for a final
    partial pass. No target exceeds ``max_repeats`` passes, and the sampled token count is within
    half a document of the target.

    A null source is treated as a separate source. Null or negative sizes and weights count as 0.
    Rows with the same source and id, including null, share a hash and are sampled as one document.
    Other columns are ignored. Empty input produces an empty result.
    """
    if max_repeats < 1 or not budgets or min(budgets) < 0:
        raise ValueError(
            "max_repeats must be at least 1, and there must be budgets of at least 0"
        )
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    hashed_docs = doc_sizes.select(
        source_key, _sample_hash(seed).alias("draw"), size.alias("size")
    )
    shift = SAMPLE_HASH_BITS - BUCKET_BITS
    histogram = checkpoint_to_storage(_build_histogram(hashed_docs, shift))

    source_sizes = histogram.groupBy("origin.source").agg(
        F.sum("tokens").alias("source_size")
    )
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plans = _allocate_budgets(source_sizes, weight, budgets, max_repeats).withColumn(
        "passes", passes
    )
    remainder = F.greatest(
        F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0)
    )
    plans = checkpoint_to_storage(
        plans.select(source_key, F.struct("*").alias("plan"), remainder.alias("rest"))
    )

    searches = checkpoint_to_storage(
        _refine_searches(
            plans.filter(F.col("rest") > 0).withColumn("bucket", F.lit(0)), histogram
        )
    )
    while not searches.filter(F.col("lowest") < F.col("highest")).isEmpty():
        bucketed = hashed_docs.withColumn("bucket", F.shiftright("draw", shift))
        hashed_docs = checkpoint_to_storage(
            bucketed.join(searches, ["origin", "bucket"], "left_semi")
        )
        shift -= BUCKET_BITS
        searches = checkpoint_to_storage(
            _refine_searches(searches, _build_histogram(hashed_docs, shift))
        )

    # Include the boundary document if that brings the total closer to the target.
    threshold = F.col("lowest") + (2 * F.col("rest") > F.col("tokens")).cast("long")
    resolved_plans = plans.drop("rest").join(searches, ["origin", "plan"], "left")
    return checkpoint_to_storage(
        resolved_plans.select(
            "plan.*",
            F.coalesce(threshold, F.lit(0)).alias("threshold"),
            F.lit(seed).alias("seed"),
        )
    )


def _join_mix_plans(docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Join each document, as the struct ``row``, to its source's plans and compute ``copies`` per plan."""
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        thresholds, F.col("row.source").eqNullSafe(F.col("source"))
    )
    return joined.withColumn(
        "copies",
        F.col("passes")
        + (_sample_hash(F.col("seed")) < F.col("threshold")).cast("long"),
    )


def with_copies(docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return one row per document and budget, adding ``budget``, ``source_size``, ``target`` and ``copies``.

    Existing columns with these names are replaced, and all others pass through.
    """
    added_cols = ["budget", "source_size", "target", "copies"]
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return _join_mix_plans(docs, thresholds).select(*passthrough_cols, *added_cols)


def count_document_words(docs: DataFrame) -> DataFrame:
    """Count each document's words once and checkpoint a narrow table for ``compute_mix_thresholds``."""
    return checkpoint_to_storage(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )


def mix_corpus(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Mix the corpus by word count, returning one row per sampled copy with its columns unchanged.

    Null and empty texts have size 0 and are sampled like any other. Sources with no words are
    dropped. See ``compute_mix_thresholds`` for other edge cases.
    """
    planned = _join_mix_plans(
        docs,
        compute_mix_thresholds(
            count_document_words(docs), weight, [budget], max_repeats, seed
        ),
    )
    return planned.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")
