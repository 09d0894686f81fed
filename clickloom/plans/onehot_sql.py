"""DuckDB SQL equivalents of the jobs in ``onehot``."""

from clickloom.plans.inputs_sql import ARCHIVE, LIVE, OBSERVED, supplied_dictionary_cte


def _fit_dictionary_cte(source_sql: str) -> str:
    return f"""
dictionary AS (
    SELECT *, row_number() OVER (ORDER BY feature_id, value) - 1 AS idx
    FROM (SELECT DISTINCT feature_id, value FROM {source_sql})
)"""


_TRAIN_DICTIONARY = _fit_dictionary_cte("features WHERE split = 'train'")
_SIZE = "(SELECT count(*) FROM dictionary) AS size"
_INDICES = "coalesce(list_sort(list(DISTINCT idx) FILTER (idx IS NOT NULL)), [])"

FIT_LOG_DICTIONARY = f"""
WITH {ARCHIVE}, {_TRAIN_DICTIONARY}
SELECT *, {_SIZE} FROM dictionary
"""

FIT_OBSERVATION_DICTIONARY = f"""
WITH {OBSERVED}, {_fit_dictionary_cte("features")}
SELECT *, {_SIZE} FROM dictionary
"""

AUDIT_DICTIONARIES = """
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY dictionary_name) AS size,
        count(*) OVER (PARTITION BY dictionary_name, idx) AS holders
    FROM feature_dictionaries
)
SELECT dictionary_name, size, count(DISTINCT feature_id) AS n_features,
    count(DISTINCT idx) FILTER (holders > 1) AS n_shared,
    count(*) FILTER (idx < 0 OR idx >= size) AS n_out_of_range,
    size - count(DISTINCT idx) FILTER (idx >= 0 AND idx < size) AS n_unused,
    n_shared + n_out_of_range + n_unused = 0 AS usable
FROM entries GROUP BY dictionary_name, size
"""

DICTIONARY_LOOKUP = f"""
WITH {LIVE}, {supplied_dictionary_cte("log_base")}
SELECT impression_id, feature_id, idx FROM features JOIN dictionary USING (feature_id, value)
"""

EXTEND_DICTIONARY = f"""
WITH {LIVE}, {supplied_dictionary_cte("log_base")}
SELECT feature_id, value, idx AS old_idx, idx FROM dictionary
UNION ALL
SELECT feature_id, value, NULL,
    (SELECT coalesce(max(idx), -1) FROM dictionary) + row_number() OVER (ORDER BY feature_id, value)
FROM (SELECT feature_id, value FROM features EXCEPT SELECT feature_id, value FROM dictionary)
"""

ONEHOT_ENCODE_LOG = f"""
WITH {ARCHIVE}, {_TRAIN_DICTIONARY},
known AS (SELECT id, idx FROM features JOIN dictionary USING (feature_id, value))
SELECT row_id, split, label, {_SIZE}, count(idx)::INTEGER AS n_entries, {_INDICES} AS indices
FROM lines LEFT JOIN known USING (id) WHERE split <> 'test' GROUP BY row_id, split, label
"""

ONEHOT_IGNORE_UNSEEN = f"""
WITH {OBSERVED}, {supplied_dictionary_cte("traits")}
SELECT obs_id, {_SIZE}, {_INDICES} AS indices,
    (count(features.feature_id) - count(idx))::INTEGER AS n_dropped
FROM observations LEFT JOIN features USING (obs_id) LEFT JOIN dictionary USING (feature_id, value)
GROUP BY obs_id
"""

ONEHOT_ENCODE_STRICT = f"""
SELECT obs_id, size, n_dropped AS n_unknown, n_dropped = 0 AS accepted,
    CASE WHEN n_dropped = 0 THEN indices END AS indices
FROM ({ONEHOT_IGNORE_UNSEEN})
"""
