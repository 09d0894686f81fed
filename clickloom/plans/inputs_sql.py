"""DuckDB SQL expressions and CTEs shared by the job queries."""


def bucket(key: str, width: str | int) -> str:
    """Return a SQL expression for the full MD5 digest of ``key`` modulo ``width``."""
    high, low = (
        f"('0x' || substr(md5({key}), {pos}, 16))::UBIGINT::UHUGEINT" for pos in (1, 17)
    )
    return f"((({high} << 64::UHUGEINT) | {low}) % ({width})::UHUGEINT)::INTEGER"


def probability(margin: str) -> str:
    """Return a SQL expression for the sigmoid of the clamped margin."""
    return f"(1 / (1 + exp(-greatest(least({margin}, 20), -20))))"


def loss(p: str, label: str = "label") -> str:
    """Return a SQL expression for the log loss of the probability ``p``."""
    clipped = f"(CASE {p} WHEN 0 THEN 1e-11 WHEN 1 THEN 1 - 1e-11 ELSE {p} END)"
    return f"(CASE {label} WHEN 1 THEN -ln({clipped}) WHEN 0 THEN -ln(1 - {clipped}) ELSE 0 END)"


def _parsed_log_ctes(log: str, prefix: str = "") -> str:
    return f"""
{prefix}lines AS (
    SELECT * EXCLUDE (fields), fields[1]::DOUBLE AS label, fields[2:] AS vals
    FROM (
        SELECT *, regexp_split_to_array(replace(line, chr(10), ''), '[\\t,]') AS fields FROM {log}
    )
    WHERE fields[1] IN ('0', '1', '0.0', '1.0')
),
{prefix}features AS (
    SELECT * EXCLUDE (line, vals),
        (generate_subscripts(vals, 1) - 1)::INTEGER AS feature_id, unnest(vals) AS value
    FROM {prefix}lines
)"""


_LIVE_LOG = "(SELECT DISTINCT impression_id AS id, * FROM live_log)"

# Archived log CTEs: ``raw`` rows, valid ``lines`` and their ``features``, each with an ``id``.
ARCHIVE = f"""
raw AS (
    SELECT row_id AS id, * EXCLUDE (u),
        CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split
    FROM (
        SELECT *, ('0x' || substr(md5('42:' || row_id), 1, 8))::BIGINT / 4294967296 AS u
        FROM click_log
    )
),{_parsed_log_ctes("raw")}"""

# Live log CTEs: ``lines`` and ``features``, or the prefixed ``live_lines`` and ``live_features``.
LIVE = _parsed_log_ctes(_LIVE_LOG)
LIVE_BESIDE_ARCHIVE = _parsed_log_ctes(_LIVE_LOG, "live_")

# The ``features`` CTE for the observations table.
OBSERVED = """
features AS (
    SELECT DISTINCT obs_id, pair.feature_id, coalesce(pair.value, '') AS value
    FROM (SELECT obs_id, unnest(feats) AS pair FROM observations)
    WHERE pair.feature_id IS NOT NULL
)"""

# Feature hashing CTEs for ``lines``: distinct ``keys``, bucket ``entries`` and hashed ``vectors``.
HASHED = f"""
keys AS (SELECT DISTINCT id, value || feature_id AS hash_key FROM features),
entries AS (
    SELECT id, {bucket("hash_key", 32768)} AS idx, count(*)::DOUBLE AS amount FROM keys GROUP BY ALL
),
vectors AS (
    SELECT lines.*, coalesce(indices, []) AS indices, coalesce(counts, []) AS counts
    FROM lines LEFT JOIN (
        SELECT id, list(idx ORDER BY idx) AS indices, list(amount ORDER BY idx) AS counts
        FROM entries GROUP BY id
    ) USING (id)
)"""


def scored(model: str = "hashed_current", name: str = "scored") -> str:
    """Return a CTE that adds a hashed model's ``probability`` to ``lines``. Requires ``HASHED``."""
    intercept = f"(SELECT intercept FROM stored_models WHERE model_name = '{model}')"
    return f"""
{name} AS (
    SELECT lines.*, {probability(f"coalesce(dot, 0) + {intercept}")} AS probability
    FROM lines LEFT JOIN (
        SELECT id, sum(amount * weight) AS dot
        FROM entries JOIN model_weights USING (idx) WHERE model_name = '{model}' GROUP BY id
    ) USING (id)
)"""


def supplied_dictionary_cte(name: str) -> str:
    """Return a ``dictionary`` CTE with the entries of a supplied dictionary."""
    return f"""
dictionary AS (
    SELECT feature_id, value, idx FROM feature_dictionaries WHERE dictionary_name = '{name}'
)"""


CLICK_COUNTS = "count(*) AS n_rows, count(*) FILTER (label = 1) AS n_clicks"
LOSS_SUMMARY = f"{CLICK_COUNTS}, sum(probability) AS expected_clicks, avg({loss('probability')}) AS log_loss"
