"""DuckDB SQL queries that reproduce the final results of the jobs in ``live``."""

from clickloom.plans.inputs_sql import (
    CLICK_COUNTS,
    HASHED,
    LIVE,
    LOSS_SUMMARY,
    loss,
    scored,
    supplied_dictionary_cte,
)

STREAM_HASH_ENCODE = f"""
WITH {LIVE}, {HASHED}
SELECT impression_id, label, indices, counts FROM vectors
"""

STREAM_SCORE = f"""
WITH {LIVE}, {HASHED}, {scored()}
SELECT impression_id, probability FROM scored
"""

STREAM_HOURLY_LOSS = f"""
WITH {LIVE}, {HASHED}, {scored()}
SELECT date_trunc('hour', logged_at) AS hour_start, {LOSS_SUMMARY}
FROM scored WHERE logged_at IS NOT NULL GROUP BY hour_start
"""

STREAM_BOUNDED_HOURLY_LOSS = f"""
WITH {LIVE}, {HASHED}, {scored()}
SELECT date_trunc('hour', logged_at) AS hour_start,
    count(*) FILTER (NOT is_late) AS n_rows,
    count(*) FILTER (NOT is_late AND label = 1) AS n_clicks,
    coalesce(sum(probability) FILTER (NOT is_late), 0) AS expected_clicks,
    avg({loss("probability")}) FILTER (NOT is_late) AS log_loss,
    count(*) FILTER (is_late) AS n_late
FROM (SELECT *, received_at > logged_at + INTERVAL 24 HOUR AS is_late FROM scored)
WHERE logged_at IS NOT NULL GROUP BY hour_start
"""

STREAM_SITE_CLICK_RATE = f"""
WITH {LIVE}
SELECT site_id, {CLICK_COUNTS}, click_rate, avg({loss("click_rate")}) AS baseline_loss
FROM (SELECT *, avg(label) OVER (PARTITION BY site_id) AS click_rate FROM lines)
GROUP BY site_id, click_rate
"""

STREAM_NEW_CATEGORIES = f"""
WITH {LIVE}, {supplied_dictionary_cte("log_base")}
SELECT feature_id, value, count(*) AS n_rows, min(received_at) AS first_received
FROM features ANTI JOIN dictionary USING (feature_id, value) GROUP BY feature_id, value
"""

STREAM_JOIN_REPORTS = f"""
SELECT DISTINCT report_id, scorer, impression_id, probability, label, {loss("probability")} AS loss
FROM served_predictions JOIN click_reports USING (impression_id)
WHERE probability BETWEEN 0 AND 1 AND label IS NOT NULL
    AND reported_at BETWEEN scored_at AND scored_at + INTERVAL 1 HOUR
"""
