"""Matrix completion: impute invalid and missing readings in a dense matrix from learned atoms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, lit

from sparseatoms.learning.dictionary import learn_dictionary
from sparseatoms.learning.prepare import filter_valid_records
from sparseatoms.learning.settings import FitSettings
from sparseatoms.operators.matrix import CELL_KEYS
from sparseatoms.operators.vectors import sum_by_key
from sparseatoms.plans.joins import lookup_join
from sparseatoms.plans.lineage import checkpoint_frame, checkpoint_with_size


def complete_matrix(
    records: DataFrame, n_atoms: int, settings: FitSettings, seed: int | None = None
) -> DataFrame:
    """Return a `value` for every (`row_id`, `col_id`) pair, flagging imputed cells as `filled`.

    An observed cell is the sum of its finite records. A missing cell is imputed as its column's
    observed mean plus the fitted value from atoms learned on the mean-imputed matrix.

    Atoms have zero mean, so adding a constant to a column does not affect atoms or codes. They are
    therefore learned from the mean-centered observed cells, without materializing missing cells.
    """
    cells = checkpoint_frame(sum_by_key(filter_valid_records(records), CELL_KEYS))
    column_means = checkpoint_with_size(
        cells.groupBy("col_id").agg(avg("value").alias("mean"))
    )
    centered = lookup_join(cells, column_means, ["col_id"]).withColumn(
        "value", expr("value - mean")
    )
    dictionary = learn_dictionary(centered, n_atoms, settings, seed)
    missing_cells = lookup_join(
        dictionary.matrix.absent_cells(dictionary.pairs), column_means, ["col_id"]
    )
    imputed_cells = missing_cells.selectExpr(
        *CELL_KEYS, "mean + fitted AS value", "true AS filled"
    )
    return cells.withColumn("filled", lit(False)).unionByName(imputed_cells)
