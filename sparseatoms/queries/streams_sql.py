"""DuckDB reference SQL for the final state of the streaming queries after all input is consumed."""

from sparseatoms.queries.inputs_sql import (
    BATCH_CTE,
    CODES_CTE,
    TALL_CTES,
    TEMPLATES_CTE,
    sum_by_key_sql,
)

STREAM_INGEST_LINES = f"""
    WITH {BATCH_CTE}
    SELECT matrix_id, count(vals) AS n_accepted, count(*) - count(vals) AS n_quarantined,
           coalesce(sum(len(vals)), 0)::BIGINT AS n_values,
           coalesce(sum(list_sum(list_transform(vals, lambda x: x * x))), 0) AS sum_squares
    FROM batch GROUP BY matrix_id"""

STREAM_CODE_DRIFT = f"""
    WITH {TALL_CTES}, {TEMPLATES_CTE}
    SELECT written_at::DATE AS day, template_id, count(*) AS n_rows,
           sum(pow(list_dot_product(vals, z), 2) / list_dot_product(z, z))
               / nullif(sum(list_dot_product(vals, vals)), 0) AS explained
    FROM (SELECT *, unnest((SELECT list(template_id) FROM templates)) AS template_id FROM tall_rows)
    JOIN templates USING (template_id)
    GROUP BY day, template_id"""

STREAM_ROW_SCORES = f"""
    WITH {CODES_CTE}
    SELECT atom_id, row_id, sum(readings.value * codes.value) AS value, count(*) AS n_records
    FROM sparse_cells readings JOIN codes USING (col_id)
    WHERE isfinite(readings.value) AND codes.value != 0
    GROUP BY atom_id, row_id"""

# Round the sums so that floating-point error does not break ties. Multiplying by pi keeps short
# decimals from landing exactly on a rounding midpoint, where they could round either way.
STREAM_SPARSE_CODES = f"""
    WITH signals AS {sum_by_key_sql("wide_signals", "signal_id, row_id")},
    totals AS (
        SELECT signal_id, col_id, coalesce(sum(cells.value * signals.value), 0) AS value
        FROM (SELECT *, unnest((SELECT list(DISTINCT signal_id) FROM signals)) AS signal_id
              FROM {sum_by_key_sql("wide_cells", "row_id, col_id")}) cells
        LEFT JOIN signals USING (signal_id, row_id)
        GROUP BY signal_id, col_id)
    SELECT *, row_number() OVER strongest::INTEGER AS rank
    FROM totals
    WINDOW strongest AS (PARTITION BY signal_id ORDER BY round(value * pi(), 10) DESC, col_id)
    QUALIFY rank <= 100"""

STREAM_DAILY_COLUMN_TOTALS = """
    SELECT observed_at::DATE AS day, col_id, count(*) AS n_records,
           count(*) FILTER (isfinite(value) IS NOT TRUE) AS n_failed,
           count(*) FILTER (loaded_at > observed_at + INTERVAL 24 HOURS) AS n_late,
           coalesce(sum(value) FILTER (isfinite(value)), 0) AS total
    FROM sparse_cells WHERE observed_at IS NOT NULL GROUP BY day, col_id"""

STREAM_CURRENT_OUTPUTS = """
    WITH owners AS (
        SELECT prefix, atom::INTEGER AS atom,
               last(request_id ORDER BY submitted_at, request_id) AS request_id,
               count(*) AS n_claims
        FROM (SELECT *, unnest(range(n_atoms)) AS atom FROM fit_requests)
        GROUP BY prefix, atom)
    SELECT *, request_id != first(request_id) OVER (PARTITION BY prefix ORDER BY atom) AS stale
    FROM owners"""
