"""Feature hashing: map categorical values to keys, and keys to buckets.

The bucket is the key's full 128-bit MD5 digest modulo the width. Spark's ``HashingTF`` and
``FeatureHasher`` use a different hash function, so their vectors are incompatible with these models.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    count,
    get,
    lit,
    md5,
    sequence,
    size,
    substring,
    transform,
    when,
    xxhash64,
)

# Default number of buckets, and the maximum that an integer index can address.
DEFAULT_WIDTH = 2**15
MAX_WIDTH = 2**31 - 1


def check_width(width: int) -> None:
    """Reject a number of buckets that cannot index a vector."""
    if not isinstance(width, int) or not 1 <= width <= MAX_WIDTH:
        raise ValueError(
            f"the number of buckets must be in 1..{MAX_WIDTH}, not {width!r}"
        )


def hash_key(feature_id: Column, value: Column) -> Column:
    """Concatenate value and feature id with no separator; ``(0, '1')`` and ``(10, '')`` collide."""
    return concat(value, feature_id.cast("string"))


def md5_digits(key: Column) -> Column:
    """Return the hex MD5 digest of a key's UTF-8 bytes, cast to binary for faster slicing."""
    return md5(key).cast("binary")


def hex_to_long(digest: Column, start: int, n_digits: int) -> Column:
    """Parse up to 15 hex digits of ``digest`` as a long, from the 1-based position ``start``."""
    return conv(substring(digest, start, n_digits).cast("string"), 16, 10).cast("long")


def digest_bucket(digest: Column, width: int) -> Column:
    """Return a hex MD5 digest modulo ``width``.

    No Spark numeric type holds 128 bits. A power-of-two width needs only the trailing digits. Other
    widths split the digest into 60, 60 and 8 bits, whose weighted remainders fit in a long.
    """
    check_width(width)
    if width & (width - 1) == 0:
        n_digits = len(f"{width - 1:x}")
        return (hex_to_long(digest, 33 - n_digits, n_digits) % width).cast("int")
    high = hex_to_long(digest, 1, 15) % width * pow(16, 17, width)
    middle = hex_to_long(digest, 16, 15) % width * pow(16, 2, width)
    return ((high + middle + hex_to_long(digest, 31, 2)) % width).cast("int")


def digests(keys: Column) -> Column:
    """Return the MD5 digest of each key in the array."""
    return transform(keys, md5_digits)


def digest_buckets(key_digests: Column, width: int) -> Column:
    """Map each digest to its bucket. Hash collisions produce duplicate buckets."""
    return transform(key_digests, lambda digest: digest_bucket(digest, width))


def count_occurrences(sorted_values: Column, distinct_values: Column) -> Column:
    """Count how often each of ``distinct_values`` occurs in the ascending ``sorted_values``."""
    run_ends = F.filter(
        sequence(lit(1), size(sorted_values)),
        lambda end: ~get(sorted_values, end - 1).eqNullSafe(get(sorted_values, end)),
    )

    def to_run_lengths(ends: Column) -> Column:
        return transform(
            ends,
            lambda end, i: (end - coalesce(get(ends, i - 1), lit(0))).cast("double"),
        )

    # Wrap run_ends in a single-element array so it is evaluated once instead of once per run.
    counts = transform(array(run_ends), to_run_lengths)[0]
    all_ones = array_repeat(lit(1.0), size(distinct_values))
    return when(size(distinct_values) == size(sorted_values), all_ones).otherwise(
        counts
    )


def content_digest(*columns: str) -> Column:
    """Aggregate rows, including duplicates, into an order-independent checksum."""
    hash_sum = F.sum(xxhash64(*columns).cast("decimal(38, 0)"))
    return concat_ws(":", count("*"), hash_sum)
