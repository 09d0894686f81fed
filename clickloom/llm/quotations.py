"""Reconstruct the reply order of conversations from quotations, then strip the quotations.

A line starting with ``>`` is a quote, unless it is in a fenced code block. Its nesting level is the
number of markers. Consecutive lines at the same level form a passage. Passages are linked to their
source messages by hashes of their normalised text. Only SQL functions are used.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``. Null text is treated as empty, null ids
form one conversation, and null turns sort first. Messages with the same turn are ordered by a hash
of role and text, and duplicate rows count as one message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    format_string,
    least,
    length,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from clickloom.llm.documents import text_or_empty
from clickloom.llm.reply_trees import depth_first_positions
from clickloom.operators.lookup import fits_broadcast, lookup
from clickloom.operators.ordering import with_position
from clickloom.sources.workspace import checkpoint

_FENCED = r"(?dm)(^```(?s:.*?)^```[^\n]*+)"
_QUOTED_LINE = r"^[ \t]*+>[^\n]*+\n?"
_ATTRIBUTION = r"^[^\n]*\bwrote:[ \t\r]*+\n\s*(?=^[ \t]*+>)"
_MARKS = r"^[ \t]*+(>(?:[ \t]*+>)*+)"
_PASSAGE = rf"(?dm){_MARKS}[^\n]*+(?:\n[ \t]*+\1(?![ \t]*+>)[^\n]*+)*+"

# A word is a run of letters and digits, or one character of a script written without spaces.
_UNSPACED = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)
_WORD = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]++|[\p{{L}}\p{{M}}\p{{N}}]"
_SENTENCE_END_OR_OMISSION = r"[.!?]\s|\.{3}|[…。]|\[snip\]"
_WINDOW_WORDS = 3

# Conversations with more rows than this are partitioned by message to avoid skew.
_TASK_ROWS = 1000


def link_quotations(messages: DataFrame) -> DataFrame:
    """Return ``message``, ``passage``, ``level`` and ``source`` for each passage with a source.

    Message keys are structs that start with ``conv_id`` and ``turn``. The passage, its lines and
    its sentences each cast a length-weighted vote for the message where they first appeared in the
    conversation. If that finds no source, e.g. for a trimmed sentence, words in shared trigrams
    vote instead. Matching therefore tolerates changes in case, punctuation and line wrapping, and
    omissions between trigrams. The source is the earlier message with the most votes, provided they
    total at least half the passage length. Ties go to the latest message.
    """
    keyed = _with_message_key(messages)
    passages = regexp_extract_all(regexp_replace("text", _FENCED, ""), lit(_PASSAGE), 0)
    quoted = (
        keyed.filter(col("text").contains(">"))
        .select("message", posexplode(passages).alias("passage", "text"))
        .withColumn("level", regexp_count(regexp_extract("text", _MARKS, 1), lit(">")))
        .withColumn("length", length(_normalize_text(col("text"))))
    )
    quote_units = checkpoint(_explode_text_units(quoted).distinct())
    quoting_conv_ids = checkpoint(quote_units.select("message.conv_id").distinct())
    if fits_broadcast(quoting_conv_ids):
        same_conversation = col("conv_id").eqNullSafe(col("message.conv_id"))
        keyed = keyed.join(broadcast(quoting_conv_ids), same_conversation, "left_semi")
    unquoted = keyed.select("message", _strip_quotations().alias("text"))
    first_seen = (
        _explode_text_units(unquoted)
        .groupBy("unit")
        .agg(F.min("message").alias("source"))
    )
    unit_sources = checkpoint(
        first_seen.join(quote_units.select("unit").distinct(), "unit")
    )
    links = checkpoint(_select_majority_source(quote_units.join(unit_sources, "unit")))
    unlinked = checkpoint(
        quoted.join(links, ["message", "passage"], "left_anti").distinct()
    )
    if unlinked.isEmpty():
        return links
    return links.unionByName(_select_majority_source(_word_votes(unlinked, unquoted)))


def thread_messages(messages: DataFrame) -> DataFrame:
    """Return messages with their thread ``position`` and ``reply_to`` turn, quotations stripped.

    A message replies to the source of its outermost linked passage (the latest if there are
    several), or else to the previous message. Positions follow a depth-first traversal of the reply
    tree, earlier replies first. ``n_links`` counts a message's linked passages. Unlinked passages
    are stripped too, as are "... wrote:" attribution lines. A message with no other content is
    kept with empty text.
    """
    return DataFrame.union(*_thread_short_and_long(messages))


def format_conversations(messages: DataFrame, part_messages: int = 64) -> DataFrame:
    """Combine ``thread_messages`` and ``render_conversations``, shuffling the text only once.

    Text is shuffled twice only for conversations that are too long for a single task.
    """
    subsets = _thread_short_and_long(messages)
    return DataFrame.union(*(render_conversations(df, part_messages) for df in subsets))


def render_conversations(threaded: DataFrame, part_messages: int = 64) -> DataFrame:
    """Render ``thread_messages`` output as ``text``, with a ``<|role|>`` line before each message.

    Long conversations are split into parts to bound row size. A null role becomes ``unknown``.
    ``<|`` in a message is escaped as ``< |`` to prevent role marker injection.
    """
    if part_messages < 1:
        raise ValueError("part_messages must be at least 1")
    role = coalesce("role", lit("unknown"))
    rendered = format_string(
        "<|%s|>\n%s\n", role, replace("text", lit("<|"), lit("< |"))
    )
    message = struct("position", "turn", "reply_to", rendered.alias("rendered"))
    part = floor(col("position") / part_messages).alias("part")
    parts = threaded.groupBy("conv_id", part).agg(
        sort_array(collect_list(message)).alias("messages"),
        F.sum("n_links").alias("n_links"),
    )
    return parts.select(
        "conv_id",
        "part",
        col("messages.turn").alias("turns"),
        col("messages.reply_to").alias("replies_to"),
        "n_links",
        array_join("messages.rendered", "").alias("text"),
    )


def _thread_short_and_long(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return threaded messages for short conversations (partitioned by id) and for long ones."""
    texts = _with_message_key(messages).withColumn("text", _strip_quotations())
    partial_rows = texts.unionByName(
        _compute_thread_positions(messages), allowMissingColumns=True
    ).withColumns(
        {"conv_id": col("message.conv_id"), "conversation": struct("message.conv_id")}
    )
    row_counts = messages.groupBy(struct("conv_id").alias("conversation")).count()
    long_ids = checkpoint(row_counts.filter(col("count") > _TASK_ROWS).drop("count"))

    def merge(df: DataFrame) -> DataFrame:
        """Merge text and position rows. Unlike a join, this can reuse a partitioning by id."""
        fields = ("reply_to", "n_links", "role", "text")
        agg_exprs = (
            any_value(name, True).alias(name) for name in ("position", *fields)
        )
        merged = df.groupBy("conv_id", "message").agg(*agg_exprs)
        return merged.select("conv_id", "position", "message.turn", *fields)

    return (
        merge(
            lookup(partial_rows, long_ids, ["conversation"], "left_anti").repartition(
                "conv_id"
            )
        ),
        merge(lookup(partial_rows, long_ids, ["conversation"], "left_semi")),
    )


def _compute_thread_positions(messages: DataFrame) -> DataFrame:
    """Compute ``position``, ``reply_to`` and ``n_links`` for each distinct ``message``."""
    message_keys = _with_message_key(messages).select("message").distinct()
    tree = checkpoint(_build_reply_tree(message_keys, link_quotations(messages)))
    # If every message replies to the previous one, the turns are already in reply order.
    starts_branch = col("parent") < col("node") - 1
    branched_roots = checkpoint(tree.filter(starts_branch).select("root").distinct())
    branched = tree.join(branched_roots, "root", "left_semi").select(
        "node", "parent", "tree_size"
    )
    positioned = tree.join(depth_first_positions(checkpoint(branched)), "node", "left")
    position = coalesce("position", col("node") - col("root")).alias("position")
    return positioned.select("message", position, "reply_to", "n_links")


def _with_message_key(messages: DataFrame) -> DataFrame:
    digest = xxhash64(col("role").isNull(), "role", text_or_empty()).alias("digest")
    key = struct("conv_id", "turn", digest).alias("message")
    return messages.select(key, "role", text_or_empty().alias("text"))


def _strip_quotations() -> Column:
    """Remove quotations and the leading or trailing blank lines they leave behind."""
    unquoted = regexp_replace("text", f"{_FENCED}|{_QUOTED_LINE}|{_ATTRIBUTION}", "$1")
    has_markers = col("text").rlike(f"(?dm){_MARKS}")
    return when(has_markers, btrim(unquoted, lit("\r\n"))).otherwise(col("text"))


def _normalize_text(text: Column) -> Column:
    return regexp_replace(lower(text), r"[^a-z\p{L}\p{M}\p{N}]++", "")


def _explode_text_units(df: DataFrame) -> DataFrame:
    """Explode ``text`` into hashed units: the full text, each line and each sentence."""
    parts = concat(array("text"), split("text", "\n"), split("text", r"[.!?]\s"))
    units = array_remove(array_distinct(transform(parts, _normalize_text)), "")
    unit = struct("message.conv_id", xxhash64("text").alias("hash"))
    exploded = df.withColumn("text", explode(units))
    return exploded.withColumns({"unit": unit, "votes": length("text")}).drop("text")


def _select_majority_source(votes: DataFrame) -> DataFrame:
    """Select each passage's top earlier ``source``, if ``votes`` reach half the passage length."""
    return (
        votes.filter(col("source") < col("message"))
        .groupBy("message", "passage", "level", "length", "source")
        .agg(F.sum("votes").alias("votes"))
        .filter(2 * col("votes") >= col("length"))
        .groupBy("message", "passage", "level")
        .agg(F.max(struct("votes", "source"))["source"].alias("source"))
    )


def _word_votes(passages: DataFrame, unquoted: DataFrame) -> DataFrame:
    """Return a vote per passage word and ``source`` that shares an n-gram containing the word.

    Candidates are limited to messages where one of the passage's n-grams first appeared, so common
    phrases do not cause an all-pairs join. Each candidate gets votes for all n-grams it contains.
    """
    words = regexp_extract_all(lower("text"), lit(_WORD), 0)
    conversation = struct("message.conv_id").alias("conversation")
    key_cols = ["message", "passage", "level", "length"]
    parts = posexplode(split("text", _SENTENCE_END_OR_OMISSION)).alias("part", "text")
    # Longer n-grams identify a source whose short n-grams all appeared in earlier messages.
    sizes = (_WINDOW_WORDS, 4 * _WINDOW_WORDS)
    capped_widths = array_distinct(
        array(*(least(size("words"), lit(n)) for n in sizes))
    )
    fragments = (
        passages.select(*key_cols, parts).withColumn("words", words).drop("text")
    )
    quote_ngrams = checkpoint(
        _explode_windows(fragments.withColumn("widths", capped_widths))
    )

    widths = checkpoint(
        quote_ngrams.groupBy(conversation).agg(collect_set("width").alias("widths"))
    )
    texts = lookup(
        unquoted.select("*", conversation), widths, ["conversation"], "inner"
    )
    source_ngrams = _explode_windows(
        texts.select("message", "widths", words.alias("words"))
    )
    source_ngrams = source_ngrams.select("unit", col("message").alias("source"))
    units = checkpoint(quote_ngrams.select("unit").distinct())
    matches = checkpoint(lookup(source_ngrams, units, ["unit"], "left_semi").distinct())

    first_seen = matches.groupBy("unit").agg(F.min("source").alias("source"))
    candidates = (
        quote_ngrams.join(first_seen, "unit")
        .select("message", "passage", "source")
        .distinct()
    )
    return (
        quote_ngrams.join(candidates, ["message", "passage"])
        .join(matches, ["unit", "source"])
        .select(
            *key_cols,
            "source",
            "part",
            "place",
            posexplode("run").alias("offset", "word"),
        )
        .select(*key_cols, "source", "part", col("place") + col("offset"), "word")
        .distinct()
        .withColumn("votes", length("word"))
    )


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode ``words`` into n-grams (``run``) and their hashes, for each size in ``widths``."""
    last_start = size("words") - col("width") + 1
    starts = when((col("width") > 0) & (last_start > 0), sequence(lit(1), last_start))
    return (
        df.withColumn("width", explode("widths"))
        .withColumn("place", explode(starts))
        .withColumn("run", F.slice("words", col("place"), col("width")))
        .withColumn("unit", struct("message.conv_id", xxhash64("run").alias("hash")))
        .drop("words", "widths")
    )


def _build_reply_tree(message_keys: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each message a node id, a parent and the root node of its conversation."""
    numbered = with_position(
        message_keys, ["message.conv_id", "message.turn", "message.digest"], "node"
    )
    nodes = numbered.withColumn("conversation", struct("message.conv_id"))
    tree_stats = checkpoint(
        nodes.groupBy("conversation").agg(
            F.min("node").alias("root"), count("*").alias("tree_size")
        )
    )
    outermost = max_by("source", struct(-col("level"), "source")).alias("source")
    replies = checkpoint(
        links.groupBy("message").agg(outermost, count("*").alias("n_links"))
    )
    reply_targets = replies.join(numbered.toDF("source", "quoted"), "source")
    previous = numbered.select(col("node") + 1, "message").toDF("node", "previous")
    has_parent = col("node") > col("root")
    return (
        nodes.join(tree_stats, "conversation")
        .join(reply_targets, "message", "left")
        .join(previous, "node", "left")
        .select(
            "message",
            "node",
            "root",
            "tree_size",
            when(has_parent, coalesce("quoted", col("node") - 1)).alias("parent"),
            when(has_parent, coalesce("source", "previous")["turn"]).alias("reply_to"),
            zeroifnull("n_links").alias("n_links"),
        )
    )
