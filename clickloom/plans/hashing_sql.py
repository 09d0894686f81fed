"""DuckDB SQL equivalents of the jobs in ``hashing``."""

from clickloom.plans.inputs_sql import ARCHIVE, HASHED, OBSERVED, bucket

# Build a sparse count vector from a ``buckets`` list that may contain duplicates.
_VECTOR = """
list_sort(list_distinct(buckets)) AS indices,
[len([b FOR b IN buckets IF b = i])::DOUBLE FOR i IN list_sort(list_distinct(buckets))] AS counts
"""

HASH_ENCODE_LOG = f"""
WITH {ARCHIVE}, {HASHED}
SELECT row_id, split, label, indices, counts FROM vectors
"""

HASH_BUCKET_MAPPING = f"""
WITH {OBSERVED}
SELECT *, {bucket("hash_key", 4)} AS bucket_4, {bucket("hash_key", 100)} AS bucket_100
FROM (SELECT DISTINCT obs_id, value || feature_id AS hash_key FROM features)
"""

HASH_BUCKET_COUNTS = f"""
WITH {OBSERVED},
keys AS (SELECT DISTINCT obs_id, value || feature_id AS hash_key FROM features),
placed AS (
    SELECT obs_id, n_buckets, list({bucket("hash_key", "n_buckets")}) AS buckets
    FROM (SELECT obs_id, unnest([4, 100, 32768]) AS n_buckets FROM observations)
    LEFT JOIN keys USING (obs_id) GROUP BY obs_id, n_buckets
)
SELECT obs_id, n_buckets, {_VECTOR} FROM placed
"""

HASH_ENCODE_TYPED_COLUMNS = f"""
WITH keyed AS (
    SELECT event_id, (event_type IS NOT DISTINCT FROM 'click')::DOUBLE AS label,
        [concat(user_id, 0), concat(hour(ts), 1), concat(isodow(ts) - 1, 2), concat(props, 3)]
            AS keys
    FROM events
)
SELECT event_id, label, {_VECTOR}
FROM (SELECT *, [{bucket("k", 32768)} FOR k IN list_distinct(keys)] AS buckets FROM keyed)
"""

HASH_COLLISION_SWEEP = f"""
WITH {ARCHIVE},
widths AS (SELECT [4, 100, 32768, 1048576, 16777216] AS all_widths),
keys AS (SELECT DISTINCT value || feature_id AS hash_key FROM features),
loads AS (
    SELECT n_buckets, {bucket("hash_key", "n_buckets")} AS idx, count(*) AS n
    FROM (SELECT hash_key, unnest((SELECT all_widths FROM widths)) AS n_buckets FROM keys)
    GROUP BY ALL
)
SELECT n_buckets, coalesce(sum(n), 0)::BIGINT AS n_keys, count(n) AS used_buckets,
    coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS colliding_keys, coalesce(max(n), 0) AS max_load
FROM (SELECT unnest(all_widths) AS n_buckets FROM widths) LEFT JOIN loads USING (n_buckets)
GROUP BY n_buckets
"""

MERGED_HASH_KEYS = f"""
WITH {ARCHIVE},
keyed AS (
    SELECT *, value || feature_id AS hash_key,
        count(*) OVER (PARTITION BY id, value || feature_id) AS in_row
    FROM features
)
SELECT feature_id, value, hash_key, count(*) AS n_rows,
    count(*) FILTER (in_row > 1) AS n_merged_rows
FROM keyed GROUP BY feature_id, value, hash_key QUALIFY count(*) OVER (PARTITION BY hash_key) > 1
"""

EXPLAIN_HASHED_WEIGHTS = f"""
WITH {ARCHIVE},
counts AS (
    SELECT feature_id, value, {bucket("value || feature_id", 32768)} AS bucket, count(*) AS n
    FROM features GROUP BY feature_id, value
)
SELECT bucket, coalesce(weight, 0) AS weight, count(*) OVER (PARTITION BY bucket) AS n_categories,
    feature_id AS top_feature_id, value AS top_value, n AS top_rows
FROM counts LEFT JOIN model_weights ON idx = bucket AND model_name = 'hashed_current'
QUALIFY row_number() OVER (PARTITION BY bucket ORDER BY n DESC, feature_id, value) = 1
"""
