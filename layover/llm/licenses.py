"""License detection by the Dice coefficient over word bigrams, using only DataFrame operations.

A license may be a whole file, a header or one sentence, with arbitrary line wrapping, so templates
are matched against sliding windows over a document's words. Two filters prune nearly all
comparisons: a window can reach the threshold only if its bigram count is close to the template's
(length filter) and it contains one of the template's few prefilter bigrams (prefix filter).
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.llm.license_templates import TEMPLATES

# Broadcast the templates up to this total size; use a shuffle join above it.
MAX_BROADCAST_BYTES = 1 << 20
# Spelling variants mapped to their canonical form.
SPELLING_REPLACEMENTS = {"licenc": "licens", "https": "http", "&": " and "}
WORD_PATTERN = r"[\p{L}\p{N}]+"
SENTENCE_BREAK_PATTERN = r"\R|(?<=[.!?])\s"
TOLERANCE = 1e-9
TEMPLATE_SCHEMA = (
    "license string, span int, expected array<string>, telling array<string>"
)


def normalised_words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, normalising spelling variants."""
    text = F.lower(text)
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _evaluate_once(value: Column) -> Column:
    """Wrap an expression in a single-row generator so Spark does not recompute it for each reference."""
    return F.explode(F.array(value))


def _with_bigrams(df: DataFrame, words: Column) -> DataFrame:
    """Add a ``bigrams`` column, preserving order and duplicates, and drop rows with no bigrams."""
    words_col = F.col("words")
    bigrams = F.transform(
        F.slice(words_col, 2, F.size(words_col)),
        lambda word, i: F.concat(words_col[i], F.lit(" "), word),
    )
    return (
        df.withColumn("words", _evaluate_once(words))
        .withColumn("bigrams", _evaluate_once(bigrams))
        .drop("words")
        .filter(F.size("bigrams") > 0)
    )


def _create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    row_array = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(row_array))


def _build_template_features(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_dice: float
) -> list[dict]:
    """Return each template's ``license``, bigram count (``span``), distinct bigrams (``expected``)
    and prefilter bigrams (``telling``)."""
    rows = [
        {"license": name, "wording": template_text} for name, template_text in templates
    ]
    templates_df = _create_literal_df(spark, rows, "license string, wording string")
    features = []
    for name, _, bigrams in _with_bigrams(
        templates_df, normalised_words(F.col("wording"))
    ).collect():
        distinct_bigrams = list(dict.fromkeys(bigrams))
        prefilter_bigrams = select_prefilter_bigrams(distinct_bigrams, min_dice)
        features.append(
            {
                "license": name,
                "span": len(bigrams),
                "expected": distinct_bigrams,
                "telling": prefilter_bigrams,
            }
        )
    return features


def select_prefilter_bigrams(bigrams: Sequence[str], min_dice: float) -> list[str]:
    """Select enough of a template's longest bigrams that any match must contain at least one of them."""
    min_overlap = math.ceil(len(bigrams) * min_dice / (2 - min_dice) - TOLERANCE)
    return sorted(bigrams, key=len, reverse=True)[: len(bigrams) - min_overlap + 1]


def _contains_any_bigram(text: Column, bigrams: Collection[str]) -> Column:
    first_words = sorted({bigram.split(" ")[0] for bigram in bigrams})

    def contains_bigram(words: Column) -> Column:
        def starts_bigram(word: Column, i: Column) -> Column:
            return word.isin(first_words) & F.concat_ws(
                " ", word, F.get(words, i + 1)
            ).isin(sorted(bigrams))

        return F.size(F.filter(words, starts_bigram)) > 0

    # Wrap the words in a single-element array so they are computed only once.
    return F.exists(F.array(normalised_words(text)), contains_bigram)


def _build_word_streams(texts: DataFrame, vocabulary: Collection[str]) -> DataFrame:
    """Compute each text's ``bigrams``, plus the positions (``hits``) and set (``shared``) of those in ``vocabulary``.

    ``breaks`` flags each word that starts a sentence or line, with a final true for the end of the text.
    """
    bigrams = F.col("bigrams")
    sentences = F.transform(F.split("text", SENTENCE_BREAK_PATTERN), normalised_words)
    start_flags = F.transform(
        "sentences", lambda words: F.transform(words, lambda _, i: i == 0)
    )
    hits = F.array_compact(
        F.transform(
            bigrams, lambda bigram, i: F.when(bigram.isin(sorted(vocabulary)), i)
        )
    )
    digest = F.xxhash64("text").alias("digest")
    tokenized = texts.select(
        "document", digest, _evaluate_once(sentences).alias("sentences")
    )
    return (
        _with_bigrams(tokenized, F.flatten("sentences"))
        .withColumn(
            "breaks",
            _evaluate_once(F.concat(F.flatten(start_flags), F.array(F.lit(True)))),
        )
        .withColumn("hits", _evaluate_once(hits))
        .withColumn(
            "shared",
            _evaluate_once(F.array_distinct(F.transform("hits", lambda i: bigrams[i]))),
        )
        .drop("sentences")
    )


def _match_templates(candidate_pairs: DataFrame, min_dice: float) -> DataFrame:
    """Return the ``start``, ``length`` and ``dice`` of every match for each (word stream, template) pair."""
    ratio = min_dice / (2 - min_dice) - TOLERANCE
    min_length = F.ceil(F.size("expected") * ratio).cast("int")
    max_length = F.floor(F.col("span") / ratio).cast("int")
    bigrams = F.col("bigrams")
    anchors = F.col("anchors")

    def score_window(start: Column, length: Column) -> Column:
        window_bigrams = F.slice(bigrams, start + 1, length)
        total_size = F.size(F.array_distinct(window_bigrams)) + F.size("expected")
        dice = 2 * F.size(F.array_intersect(window_bigrams, "expected")) / total_size
        return F.struct(
            start.alias("start"), length.alias("length"), dice.alias("dice")
        )

    def filter_matches(windows: Column) -> Column:
        return F.filter(windows, lambda window: window.dice >= min_dice)

    def find_matches_at(start: Column) -> Column:
        boundary_lengths = F.filter(
            F.sequence(min_length, max_length),
            lambda length: F.get("breaks", start + length + 1),
        )
        lengths = F.when(
            F.get("breaks", start), F.array_union(boundary_lengths, F.array("span"))
        )
        valid_lengths = F.filter(
            lengths.otherwise(F.array("span")),
            lambda length: start + length <= F.size(bigrams),
        )
        return filter_matches(
            F.transform(valid_lengths, lambda length: score_window(start, length))
        )

    def get_candidate_starts(anchor: Column, i: Column) -> Column:
        return F.sequence(
            F.greatest(F.lit(0), anchor - max_length + 1, F.get(anchors, i - 1) + 1),
            anchor,
        )

    window_matches = F.flatten(
        F.transform(
            F.flatten(F.transform(anchors, get_candidate_starts)), find_matches_at
        )
    )
    full_text_matches = filter_matches(F.array(score_window(F.lit(0), F.size(bigrams))))
    return (
        candidate_pairs.filter(
            F.size(F.array_intersect("shared", "expected")) >= min_length
        )
        .withColumn(
            "anchors",
            _evaluate_once(
                F.filter("hits", lambda i: F.array_contains("telling", bigrams[i]))
            ),
        )
        .withColumn("size", F.size("expected"))
        .select(
            "document",
            "digest",
            "license",
            "size",
            F.inline(F.concat(window_matches, full_text_matches)),
        )
    )


def _suppress_overlapping_matches(ranked_matches: Column) -> Column:
    """Greedily select matches in rank order, skipping any that is at least half covered by a selected match."""

    def add_if_uncovered(selected: Column, match: Column) -> Column:
        def covers(better_match: Column) -> Column:
            overlap_end = F.least(
                better_match.start + better_match.length, match.start + match.length
            )
            return (
                2 * (overlap_end - F.greatest(better_match.start, match.start))
                >= match.length
            )

        return F.when(F.exists(selected, covers), selected).otherwise(
            F.concat(F.array(match), selected)
        )

    return F.aggregate(ranked_matches, F.slice(ranked_matches, 1, 1), add_if_uncovered)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Detect licenses anywhere in each ``text``. ``templates`` holds (license name, template text) pairs.

    Returns each row's ``doc_id``, its best-matching ``license`` and ``dice`` score, and a sorted list
    of all ``licenses`` found. Each template is compared with every window of the same word count,
    every span of sentences or lines of similar length, and the full text. A passage is assigned to
    the most similar template scoring at least ``min_dice``, unless a better accepted match covers at
    least half of it. Ties are broken by longest template, then by license name.

    Texts with no license, including null and empty texts, get a null ``license`` and ``dice`` and an
    empty list. Rows with the same id, including null, are treated as one document and all receive
    its result. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    template_features = _build_template_features(docs.sparkSession, templates, min_dice)
    template_index = _create_literal_df(
        docs.sparkSession, template_features, TEMPLATE_SCHEMA
    ).withColumn("key", F.explode("telling"))
    if sum(len(template_text) for _, template_text in templates) <= MAX_BROADCAST_BYTES:
        template_index = F.broadcast(template_index)

    # Wrap the id in a struct to make the join key null-safe.
    texts = docs.select(F.struct("doc_id").alias("document"), "text")
    candidate_texts = texts.filter(
        _contains_any_bigram(
            F.col("text"),
            {
                bigram
                for template in template_features
                for bigram in template["telling"]
            },
        )
    )
    streams = _build_word_streams(
        candidate_texts,
        {bigram for template in template_features for bigram in template["expected"]},
    )
    # Deduplicate (text, template) pairs by keeping only the row for their first shared prefilter bigram.
    is_first_key = F.col("key") == F.get(F.array_intersect("telling", "shared"), 0)
    candidate_pairs = (
        streams.withColumn("key", F.explode("shared"))
        .join(template_index, "key")
        .filter(is_first_key)
    )
    sort_key = F.struct(
        (-F.col("dice")).alias("distance"),
        (-F.col("size")).alias("shortness"),
        "license",
        "length",
        "start",
    )
    detected_licenses = (
        _match_templates(candidate_pairs, min_dice)
        .groupBy("document", "digest")
        .agg(F.sort_array(F.collect_set(sort_key)).alias("ranked"))
        .select(
            "document",
            F.explode(_suppress_overlapping_matches(F.col("ranked"))).alias("merit"),
        )
        .groupBy("document")
        .agg(
            F.min("merit").alias("best"),
            F.sort_array(F.collect_set("merit.license")).alias("licenses"),
        )
    )
    return texts.join(detected_licenses, "document", "left").select(
        "document.doc_id",
        "best.license",
        (-F.col("best.distance")).alias("dice"),
        F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
    )
