"""DuckDB reference SQL for the vector queries."""

from sparseatoms.queries.inputs_sql import (
    ATOMS_CTE,
    DENSE_ATOMS_CTE,
    SPARSE_CTES,
    nonzero_count_sql,
    sum_by_key_sql,
)

SAVED_VECTORS_CTES = f"""
    entries AS (
        SELECT vector_id, idx, value
        FROM {sum_by_key_sql("vector_entries", "vector_id, idx")} JOIN vector_headers USING (vector_id)
        WHERE idx >= 0 AND idx < length),
    dense AS (
        SELECT vector_id, length, idx, coalesce(value, 0) AS value
        FROM (SELECT vector_id, length, unnest(range(length)) AS idx FROM vector_headers)
        LEFT JOIN entries USING (vector_id, idx))"""

ZERO_FILL_VECTORS = f"WITH {SAVED_VECTORS_CTES} SELECT vector_id, idx, value FROM dense"

VECTOR_MEANS = f"""
    WITH {SAVED_VECTORS_CTES}
    SELECT vector_id, count(idx) AS n_entries,
           CASE WHEN length > 0 THEN coalesce(sum(value), 0) / length END AS mean
    FROM vector_headers LEFT JOIN entries USING (vector_id) GROUP BY vector_id, length"""

VECTOR_DISTANCES = f"""
    WITH {SAVED_VECTORS_CTES},
    pairs AS (
        SELECT own.vector_id, own.previous_id,
               unnest(range(greatest(own.length, previous.length, 1))) AS idx
        FROM vector_headers own
        JOIN vector_headers previous ON previous.vector_id = own.previous_id)
    SELECT pairs.vector_id, previous_id,
           sqrt(sum(pow(coalesce(a.value, 0) - coalesce(b.value, 0), 2))) AS distance
    FROM pairs
    LEFT JOIN entries a ON a.vector_id = pairs.vector_id AND a.idx = pairs.idx
    LEFT JOIN entries b ON b.vector_id = pairs.previous_id AND b.idx = pairs.idx
    GROUP BY ALL"""

UNCONVERGED_VECTORS = f"""
    SELECT vector_id, distance
    FROM ({VECTOR_DISTANCES}) moved
    ANTI JOIN vector_headers later ON later.previous_id = moved.vector_id
    WHERE distance > 0.125"""

SPARSIFY_VECTORS = f"""
    WITH {SAVED_VECTORS_CTES}
    SELECT vector_id, idx, CASE WHEN kept THEN value ELSE 0 END AS value, kept
    FROM (SELECT *, row_number() OVER (PARTITION BY vector_id ORDER BY value DESC, idx)
                    <= {nonzero_count_sql("length", 4)} AS kept
          FROM dense)"""

ASSEMBLE_DENSE_VECTORS = f"""
    WITH {SAVED_VECTORS_CTES}
    SELECT vector_id, coalesce(vals, []) AS vals
    FROM vector_headers
    LEFT JOIN (SELECT vector_id, list(value ORDER BY idx) AS vals FROM dense GROUP BY vector_id)
    USING (vector_id)"""

NORMALIZE_CENTERED = f"""
    WITH {SAVED_VECTORS_CTES},
    shifted AS (
        SELECT vector_id, idx, value - max(value) OVER (PARTITION BY vector_id) AS x FROM dense),
    centered AS (SELECT vector_id, idx, x - avg(x) OVER (PARTITION BY vector_id) AS d FROM shifted)
    SELECT vector_id, idx, d / nullif(sqrt(sum(d * d) OVER (PARTITION BY vector_id)), 0) AS value
    FROM centered"""

NORMALIZE_RAW = f"""
    WITH {SPARSE_CTES}, {ATOMS_CTE}, {DENSE_ATOMS_CTE}
    SELECT atom_id, row_id,
           (value - avg(value) OVER atom) / nullif(sqrt(sum(value * value) OVER atom), 0) AS value
    FROM dense_atoms WINDOW atom AS (PARTITION BY atom_id)"""

SORT_VECTOR_ENTRIES = f"""
    WITH {ATOMS_CTE}
    SELECT *, row_number() OVER (PARTITION BY atom_id ORDER BY value DESC, row_id) AS rank
    FROM atoms"""

TOP_R_ENTRIES = f"""
    SELECT atom_id, row_id, value
    FROM ({SORT_VECTOR_ENTRIES})
    QUALIFY rank <= {nonzero_count_sql("count(*) OVER (PARTITION BY atom_id)", 8)}"""

RANDOM_START_VECTORS = f"""
    WITH {SPARSE_CTES},
    draws AS (
        SELECT *, ('0x' || left(md5('42:' || atom || ':' || row_id), 13))::BIGINT / 2 ** 52 AS draw
        FROM (SELECT unnest([0, 1, 2]) AS atom, row_id FROM matrix_rows)),
    centered AS (SELECT *, draw - avg(draw) OVER (PARTITION BY atom) AS d FROM draws)
    SELECT atom, row_id, draw, d / nullif(sqrt(sum(d * d) OVER (PARTITION BY atom)), 0) AS value
    FROM centered"""

# Draw k needs LCG state 2k + 1, so jump ahead to it using exponentiation by squaring.
JAVA_START_VECTORS = f"""
    WITH RECURSIVE {SPARSE_CTES},
    jumps AS (
        SELECT atom, row_id, 2 * row_number() OVER (ORDER BY atom, row_id) - 1 AS steps,
               xor(42, 25214903917)::HUGEINT AS state, 25214903917::HUGEINT AS a, 11::HUGEINT AS c
        FROM (SELECT unnest([0, 1, 2]) AS atom, row_id FROM matrix_rows)
        UNION ALL
        SELECT atom, row_id, steps // 2,
               CASE WHEN steps % 2 = 1 THEN (a * state + c) % (1::HUGEINT << 48) ELSE state END,
               a * a % (1::HUGEINT << 48), (a * c + c) % (1::HUGEINT << 48)
        FROM jumps WHERE steps > 0),
    draws AS (
        SELECT atom, row_id,
               (((state >> 22) << 27)
                + (((25214903917 * state + 11) % (1::HUGEINT << 48)) >> 21)) / 2 ** 53 AS draw
        FROM jumps WHERE steps = 0)
    SELECT *, (draw - avg(draw) OVER same) / sqrt(sum(draw * draw) OVER same) AS value
    FROM draws WINDOW same AS (PARTITION BY atom)"""
