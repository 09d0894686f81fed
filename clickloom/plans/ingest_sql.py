"""DuckDB SQL equivalents of the jobs in ``ingest``."""

from clickloom.plans.inputs_sql import ARCHIVE

NORMALIZE_DELIMITERS = """
SELECT row_id, replace(replace(line, chr(10), ''), chr(9), ',') AS line FROM click_log
"""

VALIDATE_CLICK_LOG = f"""
WITH checked AS (
    SELECT row_id, string_split(line, ',') AS fields, (len(fields) - 1)::INTEGER AS n_features,
        CASE WHEN line IS NULL THEN 'missing_line'
            WHEN line = '' THEN 'blank_line'
            WHEN fields[1] NOT IN ('0', '1', '0.0', '1.0') THEN 'bad_label'
            WHEN n_features <> 39 THEN 'field_count' END AS problem
    FROM ({NORMALIZE_DELIMITERS})
)
SELECT row_id, problem, n_features, problem <> 'field_count' AS rejected
FROM checked WHERE problem IS NOT NULL
"""

PARSE_CLICK_LOG = f"""
WITH {ARCHIVE}
SELECT row_id, label, len(vals)::INTEGER AS n_features, vals AS feature_values FROM lines
"""

EXPLODE_FEATURES = f"""
WITH {ARCHIVE}
SELECT row_id, feature_id, value, label FROM features
"""
