"""DuckDB SQL equivalents of the jobs in ``vectors``."""

_ENTRIES = """
checked AS (
    SELECT *, coalesce(
        size >= 1 AND len([a FOR a IN amounts IF isfinite(a)]) = len(amounts)
        AND CASE WHEN indices IS NULL THEN len(amounts) = size
            ELSE len(indices) = len(amounts)
                AND len(list_distinct([i FOR i IN indices IF i >= 0 AND i < size])) = len(indices)
            END,
        false) AS well_formed
    FROM raw_vectors
),
entries AS (
    SELECT vector_id, coalesce(given, place - 1)::INTEGER AS idx, amount
    FROM (
        SELECT vector_id, unnest(indices) AS given, unnest(amounts) AS amount,
            generate_subscripts(amounts, 1) AS place
        FROM checked WHERE well_formed
    )
    WHERE given IS NOT NULL OR amount <> 0
)"""

ASSEMBLE_SPARSE_VECTORS = f"""
WITH {_ENTRIES},
lists AS (
    SELECT vector_id, list(idx ORDER BY idx) AS places, list(amount ORDER BY idx) AS numbers
    FROM entries GROUP BY vector_id
)
SELECT vector_id, size, well_formed, CASE WHEN well_formed THEN coalesce(places, []) END AS indices,
    CASE WHEN well_formed THEN coalesce(numbers, []) END AS amounts
FROM checked LEFT JOIN lists USING (vector_id)
"""

VECTOR_DOT = f"""
WITH {_ENTRIES}
SELECT vector_id, model_name, coalesce(sum(amount * weight), 0) AS dot
FROM checked JOIN stored_models ON width = size
LEFT JOIN entries USING (vector_id) LEFT JOIN model_weights USING (model_name, idx)
WHERE well_formed GROUP BY vector_id, model_name
"""

LOWEST_WEIGHTS = """
WITH dense AS (
    SELECT model_name, idx, coalesce(weight, 0) AS weight
    FROM (SELECT model_name, unnest(range(width)) AS idx FROM stored_models)
    LEFT JOIN model_weights USING (model_name, idx)
)
SELECT model_name,
    (row_number() OVER (PARTITION BY model_name ORDER BY weight, idx))::INTEGER AS position,
    idx, weight
FROM dense QUALIFY position <= 5
"""
