"""Group near-duplicate documents using SimHash fingerprints and pivot distance tables.

Candidate pairs are pruned by their distances to fixed pivot fingerprints, and the remaining pairs
are verified; see ``tasks.pivots``. Pivot filtering alone would still examine every pair, so the
distinct fingerprints are bucketed first. Bucketing loses no matches: by the pigeonhole principle,
fingerprints within Hamming distance ``d`` agree on at least one of any ``d + 1`` disjoint bit sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)

from clickloom.llm.components import component_roots
from clickloom.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    map_text_batches,
    exclude_documents,
)
from clickloom.llm.tasks.fingerprints import fingerprint_texts
from clickloom.llm.tasks.pivots import choose_pivots, link_buckets
from clickloom.operators.lookup import lookup
from clickloom.sources.workspace import checkpoint


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    Fingerprints use shingles of ``shingle_words`` words and match at a Hamming distance of at most
    ``max_distance``. ``n_pivots`` and ``max_bucket`` (the maximum number of fingerprints per
    bucket) affect performance only, not results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    n_pivots: int = 32
    max_bucket: int = 200_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or not 1 <= self.n_pivots <= 64
        ):
            raise ValueError(
                "need shingle_words >= 1, max_distance >= 0 and 1 to 64 pivots"
            )
        if self.max_bucket < 2**self.max_distance:
            raise ValueError("max_bucket must be at least 2 ** max_distance")


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's document key and 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in over half of the shingles' XXH64 hashes, computed after ASCII
    lowercasing. A text with fewer than ``shingle_words`` words forms a single shingle, and a text
    with no words has fingerprint 0.
    """
    fingerprint_batch = partial(fingerprint_texts, shingle_words)
    return map_text_batches(
        select_keyed_texts(docs), fingerprint_batch, "fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's document key, ``fingerprint``, ``component_id`` and ``is_first``.

    A group is a connected component of matching fingerprints; no match is missed. Its id is its
    smallest ``doc_id``, or null if all its ids are null. ``is_first`` marks that document, with
    ties broken by text hash. Null and empty texts are matched like any other. Duplicate rows get
    identical results, other columns are ignored, and empty input returns an empty result.
    """
    return group_fingerprints(compute_fingerprints(docs, config.shingle_words), config)


def group_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Compute ``near_duplicate_groups`` from the output of ``compute_fingerprints``."""
    fingerprints = checkpoint(fingerprints)
    sort_key = struct(col("doc_id").isNull().alias("nameless"), *DOC_KEY)
    # Map-side aggregation collapses exact duplicates before the shuffle.
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = component_roots(_find_duplicate_edges(distinct, config)).withColumnRenamed(
        "node", "fingerprint"
    )
    root = coalesce("root", "fingerprint")
    members = checkpoint(
        distinct.join(roots, "fingerprint", "left").withColumn("root", root)
    )
    representatives = checkpoint(
        members.groupBy("root").agg(F.min("first").alias("first"))
    )
    return fingerprints.join(
        members.drop("first").join(representatives, "root"), "fingerprint"
    ).select(
        *DOC_KEY,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the first document of each ``near_duplicate_groups`` group.

    Rows are returned unchanged. If several rows share that document's id and text, the one whose
    JSON representation sorts first is kept.
    """
    groups = checkpoint(
        near_duplicate_groups(docs, config).groupBy(*DOC_KEY, "is_first").count()
    )
    representatives = exclude_documents(docs, groups.filter(~col("is_first")))
    if groups.filter(col("is_first") & (col("count") > 1)).isEmpty():
        return representatives
    keyed = representatives.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    return (
        keyed.groupBy(*DOC_KEY)
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _find_duplicate_edges(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Find edges that connect all matching fingerprints, at most one per fingerprint and bucket."""
    find_edges = partial(
        link_buckets, choose_pivots(config.n_pivots), config.max_distance
    )
    by_bucket = (
        _build_candidate_buckets(fingerprints, config)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return by_bucket.mapInArrow(find_edges, "node long, parent long")


def _build_candidate_buckets(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Assign distinct fingerprints to size-bounded buckets so that every matching pair shares one.

    Oversized buckets are split repeatedly on the bits that vary within them.
    """
    n_bands = config.max_distance + 1
    fingerprint = col("fingerprint")

    def assign_buckets(df: DataFrame) -> DataFrame:
        exploded = df.select(
            "bucket", fingerprint, posexplode("shares").alias("number", "share")
        )
        bucket = xxhash64("bucket", "number", fingerprint.bitwiseAND(col("share")))
        return exploded.select(bucket.alias("bucket"), fingerprint)

    masks_expr = _split_bitmask(lit(-1).cast("long"), n_bands)
    initial_masks = fingerprints.sparkSession.range(1).select(masks_expr).first()[0]
    band_masks = array([lit(mask).cast("long") for mask in initial_masks])
    pending = assign_buckets(
        fingerprints.withColumns({"bucket": lit(0), "shares": band_masks})
    )
    bounded = pending.limit(0)
    while True:
        varying_bits = (
            bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint)).alias("varying")
        )
        oversized = checkpoint(
            pending.groupBy("bucket")
            .agg(count("*").alias("size"), varying_bits)
            .filter(col("size") > config.max_bucket)
            .select("bucket", _split_bitmask(col("varying"), n_bands).alias("shares"))
        )
        if oversized.isEmpty():
            return bounded.unionByName(pending)
        bounded = bounded.unionByName(
            lookup(pending, oversized, ["bucket"], "left_anti")
        )
        pending = checkpoint(
            assign_buckets(lookup(pending, oversized, ["bucket"], "inner"))
        )


def _split_bitmask(mask: Column, n_bands: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``n_bands`` disjoint masks."""
    one = lit(1).cast("long")
    zero = lit(0).cast("long")
    single_bit_masks = transform(
        sequence(lit(0), lit(63)), lambda shift: call_function("shiftleft", one, shift)
    )
    set_bits = F.filter(single_bit_masks, lambda bit: bit.bitwiseAND(mask) != 0)

    def build_band_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, index: index % n_bands == band)
        return aggregate(band_bits, zero, lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(n_bands - 1)), build_band_mask)
