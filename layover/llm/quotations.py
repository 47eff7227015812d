"""Reconstruct conversations from email and forum messages using only their quoted text.

Lines starting with ``>`` are quotes, with one quote level per marker. Quoted passages are
normalised, hashed and joined to the earlier message they came from, using the next deeper quote to
disambiguate. That message is the parent. Following parent links yields conversations in reply
order, with the quotes removed. Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.llm.tables import checkpoint_to_storage
from layover.operators.ordering import with_previous, with_exclusive_prefix_sum

QUOTE_PREFIX_PATTERN = r"^[ \t>]*"
# Matches the attribution line that an email client inserts before a quote.
ATTRIBUTION_PATTERN = r"(?i)\b(wrote|writes|schrieb|a écrit|escribió) ?:\s*$"
TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"


def _evaluate_once(value: Column) -> Column:
    """Wrap a value in a single-row generator so Spark evaluates it once, not once per reference."""
    return F.explode(F.array(value))


def _parse_line(raw: Column) -> Column:
    prefix = F.regexp_extract(raw, QUOTE_PREFIX_PATTERN, 0)
    return F.struct(
        (F.length(prefix) - F.length(F.replace(prefix, F.lit(">")))).alias("level"),
        F.regexp_replace(F.lower(raw), r"[^\p{L}\p{N}]+", "").alias("letters"),
        raw.alias("raw"),
    )


def _group_into_paragraphs(lines: Column) -> Column:
    """Merge consecutive lines at the same quote level. A line with no alphanumerics ends a paragraph."""

    def encode_line(line: Column, index: Column) -> Column:
        previous = F.get(lines, index - 1)
        is_continuation = (previous.level == line.level) & (previous.letters != "")
        return F.when(is_continuation, line.letters).otherwise(
            F.concat(F.lit(";"), line.level, F.lit(":"), line.letters)
        )

    def decode(part: Column) -> Column:
        level = F.substring_index(part, ":", 1).cast("int")
        return F.struct(
            level.alias("level"), F.substring_index(part, ":", -1).alias("letters")
        )

    return F.transform(
        F.array_remove(
            F.split(F.concat_ws("", F.transform(lines, encode_line)), ";"), ""
        ),
        decode,
    )


def _group_by_quote_level(lines: Column) -> Column:
    """Merge lines into one block per quote level, shallowest first.

    A block with no alphanumerics falls back to its punctuation and symbols. The level above a quote
    is included even if it has no lines, because it represents an empty message.
    """

    def build_block(level: Column) -> Column:
        level_lines = F.filter(lines, lambda line: line.level == level)
        letters = F.concat_ws("", level_lines.letters)
        symbols = F.regexp_replace(F.concat_ws("", level_lines.raw), r"[\s>]+", "")
        content = F.when(letters != "", letters).otherwise(symbols)
        return F.struct(level.alias("level"), content.alias("letters"))

    outer_levels = F.transform(lines, lambda line: F.greatest(line.level - 1, F.lit(0)))
    return F.transform(
        F.sort_array(F.array_union(lines.level, outer_levels)), build_block
    )


def _next_quote_level(level: Column) -> Column:
    """Return the next deeper non-empty entry in a message's ``levels``, or null."""
    return F.get(
        F.filter("levels", lambda block: (block.level > level) & (block["size"] > 0)), 0
    )


def parse_quotes(messages: DataFrame, min_letters: int) -> DataFrame:
    """Strip quotes from ``text`` and add the message's ``passages`` with their quote levels.

    Passages are normalised to lowercase alphanumerics. A passage is a paragraph (robust to
    rewrapping), a line (robust to trimming of adjacent lines), or a full block from ``levels``.
    Passages shorter than ``min_letters`` go in ``short_passages`` instead.
    """
    lines = F.col("lines")

    def is_content(line: Column, index: Column) -> Column:
        next_line = F.get(lines, index + 1)
        next_is_blank = next_line.raw.rlike(r"^[\s>]*$")
        next_level = F.when(next_is_blank, F.get(lines, index + 2).level).otherwise(
            next_line.level
        )
        return ~(
            F.coalesce(next_level > line.level, F.lit(False))
            & line.raw.rlike(ATTRIBUTION_PATTERN)
        )

    def hash_passage(passage: Column) -> Column:
        digest = F.xxhash64(passage.letters)
        size = F.length(passage.letters)
        return F.struct(
            passage.level.alias("level"), digest.alias("digest"), size.alias("size")
        )

    passages = F.concat(
        _group_into_paragraphs(lines),
        F.transform(lines, lambda line: line.dropFields("raw")),
    )
    passages = F.array_distinct(F.concat(F.transform(passages, hash_passage), "levels"))
    short_passages = F.filter(
        "passages", lambda passage: passage["size"].between(1, min_letters - 1)
    )
    unquoted_text = F.concat_ws("\n", F.filter(lines, lambda line: line.level == 0).raw)
    return (
        messages.withColumn(
            "lines",
            _evaluate_once(
                F.transform(
                    F.split(F.coalesce("text", F.lit("")), r"\r\n?|\n"), _parse_line
                )
            ),
        )
        .withColumn("lines", _evaluate_once(F.filter(lines, is_content)))
        .withColumn(
            "text",
            F.btrim(F.regexp_replace(unquoted_text, r"\n{3,}", "\n\n"), F.lit("\n")),
        )
        .withColumn(
            "levels",
            _evaluate_once(F.transform(_group_by_quote_level(lines), hash_passage)),
        )
        .withColumn("passages", _evaluate_once(passages))
        .withColumn("short_passages", short_passages)
        .withColumn(
            "passages",
            F.filter("passages", lambda passage: passage["size"] >= min_letters),
        )
        .drop("lines")
    )


def _build_match_keys(parsed: DataFrame) -> DataFrame:
    """Build the join keys for each ``message``'s original text (``own``) and for its quoted text.

    Passages of any length get a ``nested`` key: a combined hash with the next deeper quote, where
    either side may be trimmed. Long passages also get a standalone key, as do short ones that make
    up a message's entire original text or its entire deepest quote.
    """

    def make_key(passage: Column, digest: Column, nested: bool) -> Column:
        return passage.withField("digest", digest).withField("nested", F.lit(nested))

    def make_nested_key(outer: Column, inner: Column) -> Column:
        return make_key(outer, F.xxhash64(outer.digest, inner.digest), True)

    def get_passages(block: Column) -> Column:
        return F.filter(
            F.concat("passages", "short_passages"),
            lambda passage: passage.level == block.level,
        )

    def build_nested_keys(block: Column) -> Column:
        inner_block = _next_quote_level(block.level)
        return F.array_union(
            F.transform(
                get_passages(block),
                lambda passage: make_nested_key(passage, inner_block),
            ),
            F.transform(
                get_passages(inner_block),
                lambda passage: make_nested_key(block, passage),
            ),
        )

    def is_standalone(block: Column) -> Column:
        return (block["size"] > 0) & (
            (block.level == 0) | _next_quote_level(block.level).isNull()
        )

    standalone = F.array_union("passages", F.filter("levels", is_standalone))
    outer_blocks = F.filter(
        "levels", lambda block: _next_quote_level(block.level).isNotNull()
    )
    match_keys = F.concat(
        F.transform(standalone, lambda x: make_key(x, x.digest, False)),
        F.flatten(F.transform(outer_blocks, build_nested_keys)),
    )
    return parsed.select("message", F.inline(match_keys)).withColumn(
        "own", F.col("level") == 0
    )


def _find_parents_by_passage(parsed: DataFrame, replies: DataFrame) -> DataFrame:
    """Find the ``parent`` of each ``message`` in ``replies`` that quotes part of an earlier one.

    The shallowest quote with a known source is used, so a reply whose parent is missing links to
    its grandparent. Among multiple sources, prefer one that itself quotes the reply's next deeper
    quote, then the most quoted, then the latest.
    """
    match_keys = (
        _build_match_keys(parsed)
        .filter("own")
        .union(_build_match_keys(replies).filter("not own"))
    )
    # A running count of a passage's earlier sources identifies the latest one for each quote. A very
    # common passage therefore yields only one pair per quote and is not skewed onto a single task.
    counted = checkpoint_to_storage(
        with_exclusive_prefix_sum(
            match_keys, ["digest"], ["message", "own"], "written", F.col("own")
        )
    )
    sources = counted.filter("own").select(
        "digest",
        (F.col("written") + 1).alias("written"),
        F.col("message").alias("parent"),
    )
    return (
        counted.filter(~F.col("own"))
        .join(sources, ["digest", "written"])
        .groupBy("message", "level", "parent")
        .agg(
            F.sum(F.when(F.col("nested"), F.col("size"))).alias("nested"),
            F.sum("size").alias("size"),
        )
        .groupBy("message")
        .agg(
            F.max(F.struct(-F.col("level"), "nested", "size", "parent")).parent.alias(
                "parent"
            )
        )
    )


def _find_parents_by_full_quote(parsed: DataFrame) -> DataFrame:
    """Find the ``parent`` of each ``message`` that fully quotes an unanswered one's text and first quote.

    If several messages match, the latest is used, so identical threads each keep their own replies.
    """

    def hash_block(block: Column) -> Column:
        inner = _next_quote_level(block.level)
        return F.when(
            (block["size"] > 0) | inner.isNotNull(),
            F.xxhash64(block.digest, inner.digest),
        )

    key_structs = [
        F.struct(
            hash_block(F.get("levels", i)).alias("digest"), F.lit(i == 0).alias("own")
        )
        for i in (0, 1)
    ]
    match_keys = parsed.select("message", F.inline(F.array(*key_structs))).filter(
        F.col("digest").isNotNull()
    )
    # Bracket matching: an original opens and a quote closes, so the two alternate at each depth.
    is_original = F.col("own").cast("long")
    order_by = ["message", "own"]
    counted = with_exclusive_prefix_sum(
        match_keys, ["digest"], order_by, "depth", 2 * is_original - 1
    )
    brackets = checkpoint_to_storage(
        counted.withColumn("depth", F.col("depth") + is_original)
    )
    return (
        with_previous(brackets, ["digest", "depth"], order_by, ["message"])
        .filter(~F.col("own") & F.col("previous").isNotNull())
        .select("message", F.col("previous.message").alias("parent"))
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Find the ``parent`` of each ``message`` that quotes an earlier one."""
    parents = checkpoint_to_storage(_find_parents_by_full_quote(parsed))
    unmatched = checkpoint_to_storage(
        parsed.filter(F.size("levels") > 1)
        .select("message")
        .join(parents, "message", "anti")
    )
    if unmatched.isEmpty():
        return parents
    return parents.union(
        checkpoint_to_storage(
            _find_parents_by_passage(parsed, parsed.join(unmatched, "message", "semi"))
        )
    )


def _resolve_chain_positions(links: DataFrame) -> DataFrame:
    """Resolve each ``message`` to the start of its chain (``head``) and its distance from it (``turn``).

    In the input, ``head`` is the message one turn back, or the message itself. Pointer jumping
    doubles the distance covered in each iteration, and only unresolved messages are advanced.
    """
    resolved = links.filter(F.col("turn") == 0)
    pending = links.filter(F.col("turn") > 0)
    while not pending.isEmpty():
        pointers = resolved.withColumn("done", F.lit(True)).union(
            pending.withColumn("done", F.lit(False))
        )
        next_hops = pointers.toDF("head", "further", "distance", "done")
        head = F.col("further").alias("head")
        turn = (F.col("turn") + F.col("distance")).alias("turn")
        advanced = checkpoint_to_storage(
            pending.join(next_hops, "head").select("message", head, turn, "done")
        )
        resolved = resolved.union(advanced.filter("done").drop("done"))
        pending = advanced.filter("not done").drop("done")
    return resolved


def link_conversations(messages: DataFrame, min_letters: int = 8) -> DataFrame:
    """Thread messages (``message_id``, ``sent_at``, ``role``, ``text``) into conversations.

    Returns ``conversation_id``, a zero-based ``turn``, ``message_id``, ``parent_id``, ``role`` and
    ``text`` with quotes and attribution lines removed. Each turn replies to the previous one. The
    first reply to a message continues its conversation. Each later reply starts a new conversation
    under its own id, with the parent repeated as turn 0. A passage shorter than ``min_letters``
    matches only together with its nested quote or, if it has none, when it is a message's entire text.

    Messages are ordered by ``sent_at`` (nulls first), then by id. Rows with a null id are dropped,
    and rows sharing an id are deduplicated to the earliest. Null text is treated as empty. A message
    that neither quotes nor is quoted forms a single-turn conversation. Long texts are not truncated,
    null roles are preserved, and other columns are ignored. Empty input produces empty output.
    """
    valid = messages.filter(F.col("message_id").isNotNull()).select(
        "message_id", "sent_at", "role", "text"
    )
    versions = parse_quotes(valid, max(min_letters, 1)).groupBy("message_id")
    content_columns = ["role", "text", "levels", "passages", "short_passages"]
    earliest = versions.agg(F.min(F.struct("sent_at", *content_columns)).alias("it"))
    # Serves as both the join key and the chronological sort key.
    message_key = F.struct("it.sent_at", "message_id").alias("message")
    parsed = checkpoint_to_storage(
        earliest.select(message_key, *(f"it.{name}" for name in content_columns))
    )

    parents = _find_parents(parsed)
    first_replies = (
        parents.groupBy("parent")
        .agg(F.min("message").alias("message"))
        .toDF("head", "message")
    )
    links = checkpoint_to_storage(
        parsed.select("message")
        .join(parents, "message", "left")
        .join(first_replies, "message", "left")
    )
    distance = F.col("head").isNotNull().cast("long")
    positions = _resolve_chain_positions(
        links.select(
            "message",
            F.coalesce("head", "message").alias("head"),
            distance.alias("turn"),
        )
    )

    branches = links.filter(F.col("head").isNull() & F.col("parent").isNotNull())
    branches = branches.select(
        F.col("message").alias("head"), F.col("parent").alias("opener")
    )
    turns = positions.join(branches, "head", "left").select(
        "head",
        (F.col("turn") + F.col("opener").isNotNull().cast("long")).alias("turn"),
        "message",
    )
    return (
        turns.union(branches.select("head", F.lit(0), "opener"))
        .join(links.select("message", "parent"), "message")
        .join(parsed, "message")
        .select(
            F.col("head.message_id").alias("conversation_id"),
            "turn",
            "message.message_id",
            F.col("parent.message_id").alias("parent_id"),
            "role",
            "text",
        )
    )


def format_chats(
    turns: DataFrame, turns_per_part: int = 64, turn_format: str = TURN_FORMAT
) -> DataFrame:
    """Format the turns from ``link_conversations`` as chat text, splitting long conversations into parts.

    Returns ``conversation_id``, a zero-based ``part``, ordered ``message_ids`` and ``chat``.
    ``turn_format`` takes a role and a text. Null roles alternate between user and assistant by turn.
    """
    role = F.coalesce(
        "role", F.when(F.col("turn") % 2 == 0, "user").otherwise("assistant")
    )
    turn = F.struct(
        "turn", "message_id", F.format_string(turn_format, role, "text").alias("shown")
    )
    parts = turns.groupBy(
        "conversation_id", F.floor(F.col("turn") / turns_per_part).alias("part")
    )
    return parts.agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conversation_id",
        "part",
        F.col("turns.message_id").alias("message_ids"),
        F.concat_ws("", "turns.shown").alias("chat"),
    )
