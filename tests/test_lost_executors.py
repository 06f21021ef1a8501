"""Query tests that simulate executor loss by repeatedly dropping all shuffle and cached data."""

import pytest

from sparseatoms.queries import factorizations, matrices, streams, text, vectors
from tests.support.answers import assert_query_result
from tests.support.losses import losing_executors
from tests.support.plans import LAYOUTS, MANY_PARTITIONS, NO_BROADCASTS


@pytest.mark.parametrize(
    ("query", "layout"),
    [
        (text.number_text_lines, "summary"),
        (vectors.sort_vector_entries, "summary"),
        (vectors.vector_distances, "summary"),
        (matrices.vector_matrix_product, "summary"),
        (matrices.merge_cell_loads, "summary"),
        (streams.stream_ingest_lines, "summary"),
        (factorizations.factorize_sparse_matrix, "rows"),
        (factorizations.factorize_wide_matrix, "columns"),
        (factorizations.alternating_step, "joins"),
    ],
)
def test_query_result_is_unaffected_by_executor_loss(
    spark, configure, odd_tables, query, layout
):
    configure(MANY_PARTITIONS | NO_BROADCASTS | LAYOUTS[layout])
    with losing_executors(spark):
        assert_query_result(query, query(spark, odd_tables), odd_tables)
