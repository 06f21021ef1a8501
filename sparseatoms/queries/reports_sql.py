"""DuckDB reference SQL for the reports that do not require fitting."""

from sparseatoms.queries.inputs_sql import ATOMS_CTE, CODES_CTE, SPARSE_CTES

# Expand the squared residual and assign each cross term to the higher of its two atom IDs, so it
# is counted only once both atoms have been subtracted.
AUDIT_GIVEN_FACTORS = f"""
    WITH {SPARSE_CTES}, {ATOMS_CTE}, {CODES_CTE},
    u AS (SELECT * FROM atoms SEMI JOIN matrix_rows USING (row_id)),
    z AS (SELECT * FROM codes SEMI JOIN matrix_columns USING (col_id)),
    terms AS (
        SELECT u.atom_id, -2 * u.value * cells.value * z.value AS term
        FROM cells JOIN u USING (row_id) JOIN z USING (atom_id, col_id)
        UNION ALL
        SELECT greatest(a, b), uu * zz
        FROM (SELECT x.atom_id AS a, y.atom_id AS b, sum(x.value * y.value) AS uu
              FROM u x JOIN u y USING (row_id) GROUP BY ALL)
        JOIN (SELECT x.atom_id AS a, y.atom_id AS b, sum(x.value * y.value) AS zz
              FROM z x JOIN z y USING (col_id) GROUP BY ALL) USING (a, b))
    SELECT id AS atom_id,
           (SELECT coalesce(sum(value), 0) FROM u WHERE atom_id = id)
               / (SELECT count(*) FROM matrix_rows) AS atom_mean,
           (SELECT sqrt(coalesce(sum(value * value), 0)) FROM u WHERE atom_id = id) AS atom_norm,
           (SELECT count(*) FROM z WHERE atom_id = id AND value != 0) AS n_nonzero,
           (SELECT sum(value * value) FROM cells)
               + (SELECT coalesce(sum(term), 0) FROM terms WHERE atom_id <= id) AS residual_ss
    FROM (SELECT atom_id AS id FROM atoms UNION SELECT atom_id FROM codes)"""
