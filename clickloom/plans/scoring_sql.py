"""DuckDB SQL equivalents of the jobs in ``scoring``."""

from clickloom.plans.inputs_sql import (
    ARCHIVE,
    HASHED,
    LIVE,
    LOSS_SUMMARY,
    bucket,
    loss,
    probability,
    scored,
    supplied_dictionary_cte,
)

_WEIGHTED = f"""{supplied_dictionary_cte("log_base")},
weighted AS (
    SELECT id, feature_id, dictionary.idx, coalesce(weight, 0) AS weight
    FROM features JOIN dictionary USING (feature_id, value)
    LEFT JOIN model_weights ON model_weights.idx = dictionary.idx AND model_name = 'onehot_base'
)"""
_MARGIN = (
    "coalesce(sum(weight), 0)"
    " + (SELECT intercept FROM stored_models WHERE model_name = 'onehot_base')"
)

SCORE_HASHED_MODEL = f"""
WITH {ARCHIVE}, {HASHED}, {scored()}
SELECT row_id, label, probability FROM scored
"""

SCORE_ONEHOT_MODEL = f"""
WITH {ARCHIVE}, {_WEIGHTED}
SELECT row_id, count(idx)::INTEGER AS n_entries, {probability(_MARGIN)} AS probability
FROM lines LEFT JOIN (SELECT DISTINCT id, idx, weight FROM weighted) USING (id) GROUP BY row_id
"""

STORED_MODEL_LOG_LOSS = f"""
WITH {ARCHIVE}, {HASHED},
attempts AS (
    SELECT id, split, label, stored_models.*
    FROM (
        SELECT *, unnest((SELECT list(model_name) FROM stored_models)) AS model_name FROM lines
    ) JOIN stored_models USING (model_name)
    WHERE encoder IN ('hashed', 'onehot')
),
positions AS (
    SELECT id, model_name, {bucket("hash_key", "width")} AS idx
    FROM attempts JOIN keys USING (id) WHERE encoder = 'hashed'
    UNION ALL
    SELECT DISTINCT id, model_name, idx
    FROM attempts JOIN features USING (id)
    JOIN feature_dictionaries USING (dictionary_name, feature_id, value) WHERE encoder = 'onehot'
),
dots AS (
    SELECT id, model_name, sum(weight) AS dot
    FROM positions JOIN model_weights USING (model_name, idx) GROUP BY id, model_name
)
SELECT model_name, split, {LOSS_SUMMARY}
FROM (
    SELECT *, {probability("intercept + coalesce(dot, 0)")} AS probability
    FROM attempts LEFT JOIN dots USING (id, model_name)
)
GROUP BY model_name, split
"""

LOSS_BY_SITE_DAY = f"""
WITH {ARCHIVE}, {HASHED}, {scored()}
SELECT site_id, logged_at::DATE AS day, {LOSS_SUMMARY} FROM scored GROUP BY site_id, day
"""

COMPARE_STORED_MODELS = f"""
WITH {LIVE}, {HASHED}, {scored("hashed_current", "newer")}, {scored("hashed_previous", "older")},
losses AS (
    SELECT {loss("newer.probability")} AS new_loss, {loss("older.probability")} AS old_loss
    FROM newer JOIN older USING (id, label)
)
SELECT count(*) AS n_rows, avg(new_loss) AS current_loss, avg(old_loss) AS previous_loss,
    avg(new_loss - old_loss) AS mean_difference,
    stddev_samp(new_loss - old_loss) / sqrt(count(*)) AS standard_error
FROM losses
"""

FEATURE_ABLATION = f"""
WITH {ARCHIVE}, {_WEIGHTED},
margins AS (
    SELECT id, label, {_MARGIN} AS margin
    FROM lines LEFT JOIN weighted USING (id) GROUP BY id, label
),
trials AS (
    SELECT *, unnest((SELECT list(DISTINCT feature_id) FROM features)) AS feature_id FROM margins
),
chances AS (
    SELECT feature_id, label, {probability("margin")} AS whole,
        {probability("margin - coalesce(weight, 0)")} AS reduced
    FROM trials LEFT JOIN weighted USING (id, feature_id)
)
SELECT feature_id, avg({loss("whole")}) AS full_loss, avg({loss("reduced")}) AS loss_without
FROM chances GROUP BY feature_id
"""
