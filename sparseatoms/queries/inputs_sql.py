"""Common table expressions that clean the input tables for the reference SQL queries."""

WHITESPACE_CHARS = r" \t\r\n\v\f"


def sum_by_key_sql(table: str, keys: str) -> str:
    """Build a subquery that sums a table's finite values by key."""
    return f"(SELECT {keys}, sum(value) AS value FROM {table} WHERE isfinite(value) GROUP BY ALL)"


def nonzero_count_sql(length: str, divisor: int) -> str:
    return f"greatest(1, round_even({length} / {divisor}, 0))"


def parse_lines_sql(lines: str) -> str:
    """Build a subquery adding `n_tokens`, `bad_position` and, if all tokens are finite, `vals`."""
    return f"""(
        SELECT * EXCLUDE (numbers),
               len(numbers)::INTEGER AS n_tokens,
               (list_position(list_transform(numbers, lambda x: x IS NULL), true) - 1)::INTEGER
                   AS bad_position,
               CASE WHEN n_tokens > 0 AND bad_position IS NULL
                    THEN list_filter(numbers, lambda x: x IS NOT NULL) END AS vals
        FROM (
            SELECT *,
                   list_transform(
                       regexp_extract_all(coalesce(line, ''), '[^{WHITESPACE_CHARS}]+'),
                       lambda token: {parse_finite_number_sql("token")}) AS numbers
            FROM {lines}))"""


def parse_finite_number_sql(token: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({token}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(TRY_CAST({token} AS DOUBLE))
             THEN TRY_CAST({token} AS DOUBLE) END"""


SPARSE_CTES = f"""
    cells AS {sum_by_key_sql("sparse_cells", "row_id, col_id")},
    matrix_rows AS (SELECT DISTINCT row_id FROM cells),
    matrix_columns AS (SELECT DISTINCT col_id FROM cells)"""

ATOMS_CTE = f"atoms AS {sum_by_key_sql('row_vectors', 'atom_id, row_id')}"

CODES_CTE = f"codes AS {sum_by_key_sql('col_vectors', 'atom_id, col_id')}"

DENSE_ATOMS_CTE = """
    dense_atoms AS (
        SELECT atom_id, row_id, coalesce(value, 0) AS value
        FROM (SELECT unnest((SELECT list(DISTINCT atom_id) FROM atoms)) AS atom_id, row_id
              FROM matrix_rows)
        LEFT JOIN atoms USING (atom_id, row_id))"""

DENSE_CODES_CTE = """
    dense_codes AS (
        SELECT atom_id, col_id, coalesce(value, 0) AS value
        FROM (SELECT unnest((SELECT list(DISTINCT atom_id) FROM codes)) AS atom_id, col_id
              FROM matrix_columns)
        LEFT JOIN codes USING (atom_id, col_id))"""

TALL_CTES = f"""
    numbered AS (
        SELECT row_number() OVER (ORDER BY file_name, byte_offset) - 1 AS row_id, *
        FROM (SELECT DISTINCT * FROM tall_lines)),
    tall AS {parse_lines_sql("numbered")},
    tall_rows AS (SELECT * FROM tall WHERE len(vals) = 32)"""

TEMPLATES_CTE = f"""
    templates AS (
        SELECT template_id,
               row_number() OVER (ORDER BY template_id) AS turn,
               list_transform(range(32), lambda i: coalesce(weights[i], 0)) AS z
        FROM (SELECT template_id, map_from_entries(list((idx, value))) AS weights
              FROM {sum_by_key_sql("tall_templates", "template_id, idx")}
              WHERE idx BETWEEN 0 AND 31 AND value != 0
              GROUP BY template_id))"""

BATCH_CTE = f"batch AS {parse_lines_sql('(SELECT DISTINCT * FROM batch_lines)')}"
