"""DuckDB reference SQL for the cell matrix queries."""

from sparseatoms.queries.inputs_sql import (
    ATOMS_CTE,
    CODES_CTE,
    DENSE_ATOMS_CTE,
    DENSE_CODES_CTE,
    SPARSE_CTES,
    nonzero_count_sql,
    sum_by_key_sql,
)


def _profile_sql(table: str) -> str:
    return f"""
        SELECT '{table}' AS matrix,
               (SELECT count(*) FROM {table}) AS n_records,
               (SELECT count(*) FROM {table} WHERE isfinite(value) IS NOT TRUE) AS n_dropped,
               count(DISTINCT row_id) AS n_rows,
               count(DISTINCT col_id) AS n_cols,
               count(*) AS n_cells,
               count(*) FILTER (value != 0) AS n_nonzero,
               n_nonzero / nullif(n_rows * n_cols, 0) AS density,
               coalesce(sum(value * value), 0) AS sum_squares
        FROM {sum_by_key_sql(table, "row_id, col_id")}"""


EXPLODE_ROWS_TO_CELLS = """
    SELECT *
    FROM (SELECT vec_id AS row_id, unnest(range(len(embedding))) AS col_id,
                 unnest(embedding)::DOUBLE AS value
          FROM embeddings)
    WHERE isfinite(value)"""

FACT_TABLE_TO_CELLS = """
    SELECT l_suppkey, l_partkey,
           dense_rank() OVER (ORDER BY l_suppkey) - 1 AS row_id,
           dense_rank() OVER (ORDER BY l_partkey) - 1 AS col_id,
           sum(l_quantity) AS value
    FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL AND isfinite(l_quantity)
    GROUP BY l_suppkey, l_partkey"""

PROFILE_CELL_MATRICES = (
    f"{_profile_sql('sparse_cells')} UNION ALL {_profile_sql('wide_cells')}"
)

ROW_AND_COLUMN_NORMS = f"""
    WITH {SPARSE_CTES}
    SELECT CASE WHEN grouping(col_id) = 1 THEN 'row' ELSE 'col' END AS axis,
           coalesce(row_id, col_id) AS idx,
           count(*) AS n_cells, sum(value) AS total, sqrt(sum(value * value)) AS norm
    FROM cells GROUP BY GROUPING SETS ((row_id), (col_id))"""

SELECT_CODE_COLUMNS = f"""
    WITH {SPARSE_CTES}, {CODES_CTE}
    SELECT * FROM cells WHERE col_id IN (SELECT col_id FROM codes WHERE value != 0)"""

VECTOR_MATRIX_PRODUCT = f"""
    WITH {SPARSE_CTES}, {ATOMS_CTE}, {DENSE_ATOMS_CTE}
    SELECT atom_id, col_id, sum(u.value * cells.value) AS value
    FROM cells JOIN dense_atoms u USING (row_id) GROUP BY atom_id, col_id"""

MATRIX_VECTOR_PRODUCT = f"""
    WITH {SPARSE_CTES}, {CODES_CTE}, {DENSE_CODES_CTE}
    SELECT atom_id, row_id, sum(cells.value * z.value) AS value
    FROM cells JOIN dense_codes z USING (col_id) GROUP BY atom_id, row_id"""

ENCODE_GIVEN_ATOMS = f"""
    SELECT *
    FROM ({VECTOR_MATRIX_PRODUCT})
    QUALIFY row_number() OVER (PARTITION BY atom_id ORDER BY value DESC, col_id)
            <= {nonzero_count_sql("count(*) OVER (PARTITION BY atom_id)", 8)}"""

DEFLATE_SPARSE_MATRIX = f"""
    WITH {SPARSE_CTES}, {ATOMS_CTE}, {CODES_CTE}, {DENSE_ATOMS_CTE},
    strongest AS (
        SELECT *
        FROM codes SEMI JOIN matrix_columns USING (col_id)
        WHERE atom_id IN (SELECT atom_id FROM atoms SEMI JOIN matrix_rows USING (row_id))
        QUALIFY row_number() OVER (PARTITION BY atom_id ORDER BY value DESC, col_id) <= 2),
    fitted AS (
        SELECT row_id, col_id, sum(u.value * z.value) AS value
        FROM dense_atoms u JOIN strongest z USING (atom_id) GROUP BY row_id, col_id)
    SELECT row_id, col_id, coalesce(cells.value, 0) - coalesce(fitted.value, 0) AS value
    FROM cells FULL JOIN fitted USING (row_id, col_id)"""

MERGE_CELL_LOADS = """
    SELECT row_id, col_id, sum(value) AS value, count(*) AS n_records,
           max(loaded_at)::DATE AS last_loaded_on
    FROM sparse_cells WHERE isfinite(value) GROUP BY row_id, col_id"""

EXPORT_CELLS_CSV = f"WITH {SPARSE_CTES} SELECT * FROM cells"

EXPORT_ATOMS_CSV = f"""
    WITH {SPARSE_CTES}, {ATOMS_CTE}, {CODES_CTE}, {DENSE_ATOMS_CTE}, {DENSE_CODES_CTE}
    SELECT 'D' AS factor, atom_id, row_id AS idx, value FROM dense_atoms
    UNION ALL
    SELECT 'Z', atom_id, col_id, value FROM dense_codes"""

APPEND_ATOMS_TEXT = f"""
    WITH {SPARSE_CTES}, {CODES_CTE}, {DENSE_CODES_CTE}
    SELECT dense_rank() OVER (ORDER BY run, atom_id) - 1 AS line_no,
           dense_rank() OVER (ORDER BY col_id) - 1 AS idx,
           printf('%.6f', value)::DOUBLE AS value
    FROM (SELECT unnest([1, 2]) AS run, * FROM dense_codes)"""
