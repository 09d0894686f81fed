"""DuckDB SQL equivalents of the jobs in ``splits``."""

from clickloom.plans.inputs_sql import ARCHIVE, CLICK_COUNTS, HASHED, loss

SPLIT_CLICK_LOG = f"""
WITH {ARCHIVE}
SELECT row_id, split FROM raw
"""

CACHE_SPLITS = f"""
WITH {ARCHIVE}
SELECT names.split, count(raw.id) AS n_rows, count(lines.id) AS n_valid
FROM (VALUES ('train'), ('validation'), ('test')) AS names (split)
LEFT JOIN raw ON raw.split = names.split
LEFT JOIN lines ON lines.id = raw.id
GROUP BY names.split
"""

SPLIT_CLICK_RATES = f"""
WITH {ARCHIVE}
SELECT split, {CLICK_COUNTS}, avg(label) AS click_rate FROM lines GROUP BY split
"""

BASELINE_LOG_LOSS = f"""
WITH {ARCHIVE},
rated AS (SELECT *, (SELECT avg(label) FROM lines WHERE split = 'train') AS train_rate FROM lines)
SELECT split, count(*) AS n_rows, train_rate, avg({loss("train_rate")}) AS baseline_loss
FROM rated WHERE split <> 'test' AND train_rate IS NOT NULL GROUP BY split, train_rate
"""

DENSE_ROW_INDEX = f"""
WITH {ARCHIVE}
SELECT row_id, split, row_number() OVER (ORDER BY row_id) - 1 AS position,
    row_number() OVER (PARTITION BY split ORDER BY row_id) - 1 AS split_position
FROM raw
"""

HEAD_ROWS = f"""
WITH {ARCHIVE}, {HASHED}
SELECT (row_number() OVER (ORDER BY row_id) - 1)::INTEGER AS position, row_id,
    replace(replace(line, chr(10), ''), chr(9), ',') AS line, indices, counts
FROM vectors WHERE split = 'train' ORDER BY row_id LIMIT 5
"""

HEAD_TOTALS = f"""
WITH {ARCHIVE}, {HASHED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY row_id) AS place FROM vectors)
SELECT split, (sum(len(vals)) FILTER (place <= 5))::BIGINT AS features_5,
    (sum(len(indices)) FILTER (place <= 20))::BIGINT AS entries_20,
    count(*) FILTER (place <= 100 AND label = 1) AS clicks_100
FROM ranked GROUP BY split
"""
