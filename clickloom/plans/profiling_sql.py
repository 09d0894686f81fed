"""DuckDB SQL equivalents of the jobs in ``profiling``."""

from clickloom.plans.inputs_sql import (
    ARCHIVE,
    CLICK_COUNTS,
    HASHED,
    LIVE_BESIDE_ARCHIVE,
)

_SEEN_IN_TRAIN = """
marked AS (
    SELECT *, bool_or(split = 'train') OVER (PARTITION BY feature_id, value) AS seen FROM features
)"""

FEATURE_CARDINALITY = f"""
WITH {ARCHIVE}
SELECT feature_id, count(DISTINCT value) AS n_categories
FROM features WHERE split = 'train' GROUP BY feature_id ORDER BY feature_id
"""

SORTED_DISTINCT_FEATURES = f"""
WITH {ARCHIVE}
SELECT *, row_number() OVER (ORDER BY feature_id, value) - 1 AS position
FROM (SELECT DISTINCT feature_id, value FROM features)
"""

CATEGORY_CLICK_RATES = f"""
WITH {ARCHIVE}
SELECT feature_id, value, {CLICK_COUNTS}, avg(label) AS click_rate FROM features GROUP BY ALL
"""

CATEGORY_FREQUENCY_HISTOGRAM = f"""
WITH {ARCHIVE},
counts AS (SELECT feature_id, count(*) AS frequency FROM features GROUP BY feature_id, value)
SELECT feature_id, pow(2, floor(log2(frequency + 0.5)))::BIGINT AS band,
    count(*) AS n_categories, sum(frequency)::BIGINT AS n_occurrences
FROM counts GROUP BY ALL
"""

UNSEEN_FEATURE_RATES = f"""
WITH {ARCHIVE}, {_SEEN_IN_TRAIN}
SELECT split, feature_id, count(*) AS n_rows, count(*) FILTER (NOT seen) AS n_unseen,
    count(DISTINCT value) FILTER (NOT seen) AS n_unseen_categories,
    n_unseen / n_rows AS unseen_rate
FROM marked WHERE split <> 'train' GROUP BY split, feature_id
"""

NONZERO_COUNTS = f"""
WITH {ARCHIVE}, {HASHED}, {_SEEN_IN_TRAIN}
SELECT split, sum(len(vals))::BIGINT AS n_features,
    sum(coalesce(n_seen, 0))::BIGINT AS onehot_entries,
    sum(coalesce(n_distinct, 0))::BIGINT AS n_keys, sum(len(indices))::BIGINT AS hashed_entries
FROM vectors
LEFT JOIN (SELECT id, count(*) AS n_seen FROM marked WHERE seen GROUP BY id) USING (id)
LEFT JOIN (SELECT id, count(*) AS n_distinct FROM keys GROUP BY id) USING (id)
GROUP BY split
"""

SPARSITY_REPORT = f"""
WITH {ARCHIVE}, {HASHED},
train AS (SELECT * FROM vectors WHERE split = 'train'),
encodings AS (
    SELECT 'onehot' AS encoder,
        (SELECT count(DISTINCT (feature_id, value)) FROM features WHERE split = 'train') AS width,
        count(*) AS n_rows, coalesce(sum(len(vals)), 0)::BIGINT AS n_entries
    FROM train
    UNION ALL
    SELECT 'hashed', 32768, count(*), coalesce(sum(len(indices)), 0)::BIGINT FROM train
)
SELECT *, n_entries / nullif(n_rows * width, 0) AS sparsity FROM encodings
"""

DICTIONARY_GROWTH = f"""
WITH {ARCHIVE},
days AS (
    SELECT logged_at::DATE AS day, count(*) AS n_rows FROM lines WHERE day IS NOT NULL GROUP BY day
),
arrivals AS (
    SELECT day, count(*) AS n
    FROM (SELECT min(logged_at)::DATE AS day FROM features GROUP BY feature_id, value) GROUP BY day
)
SELECT day, n_rows, coalesce(n, 0) AS new_categories,
    (sum(coalesce(n, 0)) OVER (ORDER BY day))::BIGINT AS dictionary_size
FROM days LEFT JOIN arrivals USING (day)
"""

_SHARE = "feature_id, value, count(*) / sum(count(*)) OVER (PARTITION BY feature_id)"

FEATURE_DRIFT = f"""
WITH {ARCHIVE}, {LIVE_BESIDE_ARCHIVE},
archived AS (SELECT {_SHARE} AS earlier FROM features GROUP BY feature_id, value),
live AS (SELECT {_SHARE} AS later FROM live_features GROUP BY feature_id, value)
SELECT feature_id, sum(abs(coalesce(earlier, 0) - coalesce(later, 0))) / 2 AS distance,
    coalesce(sum(later) FILTER (earlier IS NULL), 0) AS new_share
FROM archived FULL JOIN live USING (feature_id, value)
GROUP BY feature_id HAVING count(earlier) > 0 AND count(later) > 0
"""
