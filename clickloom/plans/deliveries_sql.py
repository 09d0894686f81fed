"""DuckDB reference queries for the jobs in ``deliveries``."""

from clickloom.plans.inputs_sql import CLICK_COUNTS, HASHED, LIVE

INCREMENTAL_DAILY_ENCODE = f"""
WITH {LIVE}, {HASHED}
SELECT logged_at::DATE AS day, {CLICK_COUNTS},
    count(*) FILTER (received_at::DATE > logged_at::DATE) AS n_late,
    sum(len(indices))::BIGINT AS n_entries
FROM vectors GROUP BY day
"""

MERGE_LABEL_REPORTS = f"""
WITH {LIVE},
deciding AS (
    SELECT * FROM click_reports WHERE label IN (0, 1)
    WINDOW newest_first AS (PARTITION BY impression_id ORDER BY reported_at DESC, report_id DESC)
    QUALIFY row_number() OVER newest_first = 1
)
SELECT impression_id, coalesce(deciding.label, lines.label) AS label, report_id,
    CASE WHEN lines.label IS NULL THEN 'inserted'
        WHEN lines.label <> deciding.label THEN 'changed' ELSE 'kept' END AS outcome
FROM lines FULL JOIN deciding USING (impression_id)
"""
