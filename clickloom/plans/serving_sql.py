"""DuckDB SQL equivalents of the jobs in ``serving``."""

from clickloom.plans.inputs_sql import CLICK_COUNTS, loss

_MATCHED = """
outcomes AS (
    SELECT impression_id, last(label ORDER BY reported_at, report_id) AS label
    FROM click_reports WHERE label IS NOT NULL GROUP BY impression_id
),
predictions AS (
    SELECT DISTINCT impression_id, scorer, probability, label,
        coalesce(probability BETWEEN 0 AND 1, false) AS usable
    FROM served_predictions LEFT JOIN outcomes USING (impression_id)
),
matched AS (SELECT * EXCLUDE (usable) FROM predictions WHERE usable AND label IS NOT NULL),
decided AS (SELECT * FROM matched WHERE label IN (0, 1))"""

PREDICTION_ROW_LOSS = f"""
WITH {_MATCHED}
SELECT *, {loss("probability")} AS loss FROM matched
"""

SCORER_LOSS_REPORT = f"""
WITH {_MATCHED},
fates AS (
    SELECT scorer, count(*) FILTER (NOT usable) AS n_rejected,
        count(*) FILTER (usable AND label IS NULL) AS n_unlabelled,
        count(label) FILTER (usable) AS n_matched,
        coalesce(sum(probability) FILTER (usable AND label IS NOT NULL), 0) AS expected_clicks,
        count(*) FILTER (usable AND label = 1) AS n_clicks
    FROM predictions GROUP BY scorer
),
losses AS (SELECT scorer, avg({loss("probability")}) AS log_loss FROM matched GROUP BY scorer)
SELECT * FROM fates LEFT JOIN losses USING (scorer)
"""

CALIBRATION_TABLE = f"""
WITH {_MATCHED}
SELECT scorer, least(floor(10 * probability), 9)::INTEGER AS band, {CLICK_COUNTS},
    avg(probability) AS mean_probability, avg(label) AS click_rate
FROM decided GROUP BY scorer, band
"""

SCORER_AUC = f"""
WITH {_MATCHED},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY scorer ORDER BY probability)
        + (count(*) OVER (PARTITION BY scorer, probability) - 1) / 2 AS mid_rank
    FROM decided
)
SELECT scorer, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
    (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY scorer
"""

THRESHOLD_CURVE = f"""
WITH {_MATCHED},
counted AS (
    SELECT DISTINCT scorer, probability AS threshold,
        (sum(label) OVER from_top)::BIGINT AS true_positives,
        (sum(1 - label) OVER from_top)::BIGINT AS false_positives,
        sum(label) OVER (PARTITION BY scorer) AS positives,
        sum(1 - label) OVER (PARTITION BY scorer) AS negatives
    FROM decided WINDOW from_top AS (PARTITION BY scorer ORDER BY probability DESC)
)
SELECT * EXCLUDE (positives, negatives),
    true_positives / (true_positives + false_positives) AS "precision",
    true_positives / nullif(positives, 0) AS recall,
    false_positives / nullif(negatives, 0) AS false_positive_rate
FROM counted
"""

LIFT_BY_DECILE = f"""
WITH {_MATCHED},
placed AS (
    SELECT *, count(*) OVER (PARTITION BY scorer) AS n,
        sum(label) OVER (PARTITION BY scorer) AS hits,
        row_number() OVER (PARTITION BY scorer ORDER BY probability DESC, impression_id) - 1 AS i
    FROM decided
),
deciles AS (
    SELECT scorer, (10 * i // n + 1)::INTEGER AS decile, n, hits, {CLICK_COUNTS}
    FROM placed GROUP BY ALL
)
SELECT scorer, decile, n_rows, n_clicks, (n_clicks / n_rows) / nullif(hits / n, 0) AS lift,
    sum(n_clicks) OVER (PARTITION BY scorer ORDER BY decile) / nullif(hits, 0) AS captured_share
FROM deciles
"""
