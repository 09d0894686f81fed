"""Finding benchmark items in documents, also with other numbers, names and units put in.

Windows of tokens are hashed twice, as they stand and as templates, and joined to an index of the
benchmark's windows. A template match counts only if its slots are consistent: where the item
repeats a name or unit the document must too, and different names must stay different. Numbers are
free, since equal numbers are often a coincidence. Only SQL functions are used.

A template window of two thirds or more placeholders would match any table of figures or list of
names. It counts only in line with a telling window, one with fewer, of the same item. An item
without any telling window is therefore found only as it stands.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clickloom.limits import BROADCAST_BYTES
from clickloom.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    text_or_empty,
    exclude_documents,
)
from clickloom.llm.templates import NAME, PLACEHOLDERS, UNIT, slot_value, with_template
from clickloom.operators.lookup import fits_broadcast, lookup
from clickloom.sources.workspace import checkpoint

# What a broadcast spends on one 64-bit word of the filter that stands in for a large index.
_FILTER_WORD_BYTES = 40


@dataclass(frozen=True)
class OverlapConfig:
    """A leak is a passage in which matching ``window``-token windows cover ``min_tokens`` tokens.

    A shorter item leaks if all of it is there. Items under ``shortest_item`` tokens prove nothing.
    """

    window: int = 8
    min_tokens: int = 13
    shortest_item: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.shortest_item <= self.window <= self.min_tokens:
            raise ValueError("need 1 <= shortest_item <= window <= min_tokens")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """One row per leaked passage of a document, for a ``benchmark`` of ``item_id`` and ``text``.

    It has the document's key, the passage's ``first_token`` and ``end_token``, how many of them
    matched, the ``item_ids`` and whether it is ``reparameterised``. Case, punctuation and white
    space are ignored. The ids are those of all items with a matching window in the passage. Null
    and empty texts match nothing, and repeated rows of either table count once.
    """
    members = checkpoint(_build_item_windows(benchmark, overlap))
    index = checkpoint(_build_window_index(members))
    widths = [width for (width,) in index.select("width").distinct().collect()]
    windows = _explode_windows(
        with_template(select_keyed_texts(docs)), widths or [overlap.window]
    )
    probes = windows.select(
        *DOC_KEY, "place", "hash", _slice_window("words").alias("values")
    )
    hits = checkpoint(
        _filter_candidate_hits(_join_index(probes, index), overlap).select(
            probes.columns
        )
    )
    if fits_broadcast(members):
        members = broadcast(members)
    return _aggregate_passages(_match_item_windows(hits, members), overlap)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """One row per row of ``docs``: whether it is ``contaminated``, and a summary of its leaks.

    Repeated rows get equal results. With an empty benchmark nothing is contaminated.
    """
    document = struct(*DOC_KEY).alias("document")
    leaks = find_leaks(docs, benchmark, overlap).groupBy(document)
    summaries = leaks.agg(
        F.sum("matched_tokens").alias("matched_tokens"),
        bool_or("reparameterised").alias("reparameterised"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )
    return (
        select_keyed_texts(docs)
        .select(document)
        .join(summaries, "document", "left")
        .select(
            "document.*",
            col("matched_tokens").isNotNull().alias("contaminated"),
            coalesce("matched_tokens", lit(0)).alias("matched_tokens"),
            coalesce("reparameterised", lit(False)).alias("reparameterised"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """The rows of ``docs`` in which ``find_leaks`` finds nothing, unchanged."""
    return exclude_documents(docs, find_leaks(docs, benchmark, overlap))


def _slice_window(tokens: str) -> Column:
    return F.slice(tokens, col("place") + 1, col("width"))


def _explode_windows(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """A row for each ``place`` and ``width``, once ``as_template`` and once not, with its hash.

    Select the tokens away before any shuffle: within generated code the rows only point to them.
    """
    tokens = when(col("as_template"), col("template")).otherwise(col("words"))
    hashes = [
        when(
            col("width") == width,
            xxhash64(
                "as_template", *(col("ids")[col("place") + n] for n in range(width))
            ),
        )
        for width in widths
    ]
    last_place = size("ids") - col("width")
    return (
        texts.withColumn("as_template", explode(lit([False, True])))
        .withColumn("ids", transform(tokens, lambda token: xxhash64(token)))
        .withColumn("width", explode(lit(list(widths))))
        .withColumn(
            "place", explode(when(last_place >= 0, sequence(lit(0), last_place)))
        )
        .withColumn("hash", coalesce(*hashes, lit(0)))
    )


def _build_item_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """One row per window of each distinct ``item``, at its ``item_place``.

    ``variables`` numbers each name and unit by its first use in the item, units negatively, and is
    0 elsewhere.
    """

    def variable(token: Column, word: Column) -> Column:
        first_use = array_position("words", word)
        return (
            when(token == NAME, first_use).when(token == UNIT, -first_use).otherwise(0)
        )

    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    items = with_template(items.withColumn("item", xxhash64("item_id", "text")))
    items = items.withColumn("variables", zip_with("template", "words", variable))
    n_slots = size(
        F.filter(_slice_window("template"), lambda token: token.isin(*PLACEHOLDERS))
    )
    is_telling = ~col("as_template") | (3 * n_slots < 2 * col("width"))
    return (
        _explode_windows(items, range(overlap.shortest_item, overlap.window + 1))
        .filter(col("width") == least(size("words"), lit(overlap.window)))
        .select(
            "hash",
            "as_template",
            "width",
            is_telling.alias("is_telling"),
            "item",
            "item_id",
            col("place").alias("item_place"),
            _slice_window("variables").alias("variables"),
            least(size("words"), lit(overlap.min_tokens)).alias("needed"),
        )
    )


def _build_window_index(members: DataFrame) -> DataFrame:
    """One row per distinct window, so that a common phrase cannot multiply a document's rows."""
    windows = members.groupBy("hash", "as_template", "width", "is_telling")
    return windows.agg(F.min("needed").alias("needed"))


def _join_index(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Broadcast the index if it fits. If not, a bit filter that does spares most of the shuffle."""
    if fits_broadcast(index):
        return probes.join(broadcast(index), "hash")
    n_words = max(BROADCAST_BYTES.of(index.sparkSession) // _FILTER_WORD_BYTES, 1)
    word = pmod(shiftright("hash", 6), lit(n_words)).alias("word")
    bit = expr("shiftleft(1L, int(hash & 63))")
    present = broadcast(index.groupBy(word).agg(bit_or(bit).alias("bits")))
    is_present = bit.bitwiseAND(col("bits")) != 0
    likely = probes.select("*", word).join(present, "word").filter(is_present)
    return lookup(checkpoint(likely.select(probes.columns)), index, ["hash"], "inner")


def _match_item_windows(hits: DataFrame, members: DataFrame) -> DataFrame:
    """Each item's consistent telling windows, and its other windows that are in line with them.

    The others are looked for only where an anchor puts them, since countless items may share them.
    """
    telling = hits.join(members.filter("is_telling"), "hash")
    anchors = telling.filter("as_template")
    shift = (col("place") - col("item_place")).alias("shift")
    anchored = (
        anchors.select(*DOC_KEY, "item", shift)
        .distinct()
        .join(members.filter(~col("is_telling")), "item")
        .withColumn("place", col("item_place") + col("shift"))
    )
    # Structs are equal even where their fields are null, as a document's id may be.
    spot = struct(*DOC_KEY, "place", "hash").alias("spot")
    filled = anchored.select("*", spot).join(hits.select(spot, "values"), "spot")
    extended = anchors.unionByName(filled.select(anchors.columns))
    return _filter_consistent_alignments(telling).unionByName(
        _filter_consistent_alignments(extended)
    )


def _filter_consistent_alignments(hits: DataFrame) -> DataFrame:
    """The hits of those alignments of an item with a document that fill its slots consistently."""

    def binding(variable: Column, value: Column) -> Column:
        return struct(variable.alias("variable"), slot_value(value).alias("value"))

    def n_distinct(pairs: Column, part: str) -> Column:
        return size(array_distinct(pairs[part]))

    bound = F.filter(
        zip_with("variables", "values", binding), lambda pair: pair["variable"] != 0
    )
    shift = (col("place") - col("item_place")).alias("shift")
    alignments = hits.groupBy(*DOC_KEY, "as_template", "item", "item_id", shift).agg(
        array_distinct(flatten(collect_set(bound))).alias("bindings"),
        collect_set(struct("place", "width", "needed")).alias("windows"),
    )
    pairs = col("bindings")
    names = F.filter(pairs, lambda pair: pair["variable"] > 0)
    repeats_repeat = n_distinct(pairs, "variable") == size(pairs)
    names_differ = n_distinct(names, "value") == size(names)
    consistent = alignments.filter(
        ~col("as_template") | (repeats_repeat & names_differ)
    )
    return consistent.select(*DOC_KEY, "as_template", "item_id", inline("windows"))


def _assign_passages(hits: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Put hits within a window's length of each other in one ``passage``, and count new tokens."""
    in_order = Window.partitionBy(*DOC_KEY).orderBy("place", "width", "as_template")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    end = col("place") + col("width")
    verbatim_end = when(~col("as_template"), end)

    def newly_covered(stop: Column) -> Column:
        return greatest(stop - greatest(F.max(stop).over(earlier), "place"), lit(0))

    steps = hits.withColumns(
        {
            "matched": newly_covered(end),
            "verbatim": newly_covered(verbatim_end),
            "opens": col("place") > F.max(end).over(earlier) + overlap.window,
        }
    )
    return steps.withColumn("passage", count_if("opens").over(in_order))


def _filter_candidate_hits(hits: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """The hits of documents that may hold a leak. Checking slots can only shorten a passage.

    Their short passages stay, since one of them may hold the anchor of a long one.
    """
    passage = Window.partitionBy(*DOC_KEY, "passage")
    document = Window.partitionBy(*DOC_KEY)
    is_long = F.sum("matched").over(passage) >= F.min("needed").over(passage)
    may_leak = bool_or("is_long").over(document) & bool_or("is_telling").over(document)
    measured = _assign_passages(hits, overlap).withColumn("is_long", is_long)
    return measured.withColumn("may_leak", may_leak).filter("may_leak")


def _aggregate_passages(hits: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """One row for each passage that is long enough."""
    return (
        _assign_passages(hits, overlap)
        .groupBy(*DOC_KEY, "passage")
        .agg(
            F.min("place").alias("first_token"),
            F.max(col("place") + col("width")).alias("end_token"),
            F.sum("matched").alias("matched_tokens"),
            sort_array(collect_set("item_id")).alias("item_ids"),
            (F.sum("verbatim") < F.sum("matched")).alias("reparameterised"),
            F.min("needed").alias("needed"),
        )
        .filter(col("matched_tokens") >= col("needed"))
        .drop("passage", "needed")
    )
