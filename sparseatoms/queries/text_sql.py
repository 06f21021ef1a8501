"""DuckDB reference SQL for the text queries."""

from sparseatoms.queries.inputs_sql import (
    BATCH_CTE,
    TALL_CTES,
    TEMPLATES_CTE,
    WHITESPACE_CHARS,
    parse_finite_number_sql,
)

NUMBER_TEXT_LINES = (
    f"WITH {TALL_CTES} SELECT row_id, file_name, byte_offset, line FROM numbered"
)

PARSE_TEXT_ROWS = (
    f"WITH {BATCH_CTE} SELECT matrix_id, byte_offset, n_tokens, vals FROM batch"
)

INFER_TEXT_SHAPES = f"""
    WITH {BATCH_CTE},
    commonest AS (
        SELECT matrix_id, n_tokens::BIGINT AS n_cols, count(*) AS n_rows
        FROM batch WHERE vals IS NOT NULL GROUP BY matrix_id, n_tokens
        QUALIFY row_number() OVER (PARTITION BY matrix_id ORDER BY n_rows DESC, n_cols DESC) = 1)
    SELECT matrix_id, n_lines, coalesce(n_rows, 0) AS n_rows, n_cols,
           coalesce(n_rows, 0) = n_lines AS clean
    FROM (SELECT matrix_id, count(*) AS n_lines FROM batch GROUP BY matrix_id)
    LEFT JOIN commonest USING (matrix_id)"""

VALIDATE_TEXT_MATRIX = f"""
    WITH {TALL_CTES}
    SELECT row_id, file_name, byte_offset,
           CASE WHEN n_tokens = 0 THEN 'blank'
                WHEN bad_position IS NOT NULL THEN 'bad_token'
                ELSE 'ragged' END AS reason,
           n_tokens, bad_position
    FROM tall WHERE vals IS NULL OR n_tokens != 32"""

VALIDATE_REQUESTS = f"""
    WITH {BATCH_CTE},
    inputs AS (
        SELECT matrix_id, count(*) AS n_lines, bool_or(vals IS NULL) AS has_bad_line,
               list(DISTINCT n_tokens::BIGINT) AS widths
        FROM batch GROUP BY matrix_id),
    checked AS (
        SELECT *, round_even(nonzero_fraction * n_cols, 0) AS kept,
               CASE WHEN NOT isfinite(kept) OR NOT isfinite(epsilon)
                         OR kept < 1 OR n_atoms < 1 OR epsilon < 0 THEN 'bad_arguments'
                    WHEN n_lines IS NULL THEN 'no_input'
                    WHEN has_bad_line THEN 'bad_lines'
                    WHEN n_lines != n_rows OR widths != [n_cols] THEN 'wrong_shape'
                    ELSE 'ok' END AS status
        FROM fit_requests LEFT JOIN inputs USING (matrix_id))
    SELECT request_id, status,
           CASE WHEN status = 'ok' THEN least(kept, n_cols)::BIGINT END AS r,
           CASE WHEN status = 'ok' THEN 10 * n_cols END AS max_steps,
           CASE WHEN status = 'ok' THEN prefix || '_D.txt' END AS atoms_file,
           CASE WHEN status = 'ok' THEN prefix || '_z.txt' END AS codes_file
    FROM checked"""

INGEST_TEXT_TO_CELLS = f"""
    WITH {TALL_CTES}
    SELECT row_id, unnest(range(32)) AS col_id, unnest(vals) AS value FROM tall_rows"""

LOAD_CELL_CSV = f"""
    WITH records AS (
        SELECT list_transform(
                   string_split(line, ','),
                   lambda f: regexp_replace(f, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')) AS f
        FROM (SELECT DISTINCT * FROM triple_lines)),
    typed AS (
        SELECT TRY_CAST(f[1] AS BIGINT) AS row_id, TRY_CAST(f[2] AS BIGINT) AS col_id,
               {parse_finite_number_sql("f[3]")} AS value
        FROM records
        WHERE len(f) = 3 AND f[1] SIMILAR TO '[0-9]+' AND f[2] SIMILAR TO '[0-9]+')
    SELECT row_id, col_id, sum(value) AS value, count(*) AS n_lines
    FROM typed WHERE COLUMNS(*) IS NOT NULL GROUP BY row_id, col_id"""

WHITEN_ROWS = f"""
    WITH {TALL_CTES},
    centered AS (
        SELECT *, list_transform(vals, lambda x: x - list_avg(vals)) AS d FROM tall_rows)
    SELECT file_name, byte_offset, unnest(range(32)) AS col_id,
           unnest(d) / CASE WHEN list_min(vals) < list_max(vals)
                            THEN sqrt(list_dot_product(d, d)) END AS value
    FROM centered"""

PROJECT_ROWS_ON_CODES = f"""
    WITH RECURSIVE {TALL_CTES}, {TEMPLATES_CTE},
    steps AS (
        SELECT file_name, byte_offset, 0::BIGINT AS turn, NULL::BIGINT AS template_id,
               NULL::DOUBLE AS weight, vals AS rest
        FROM tall_rows
        UNION ALL
        SELECT file_name, byte_offset, turn, template_id, weight,
               list_transform(x, lambda value, i: value - weight * z[i])
        FROM (SELECT file_name, byte_offset, templates.*, rest AS x,
                     list_dot_product(rest, z) / list_dot_product(z, z) AS weight
              FROM steps JOIN templates ON templates.turn = steps.turn + 1))
    SELECT file_name, byte_offset, template_id, weight,
           sqrt(list_dot_product(rest, rest)) AS residual_norm
    FROM steps WHERE turn > 0"""
