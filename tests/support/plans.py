"""Config overrides that force small inputs to use the execution plans meant for very large ones."""

from sparseatoms.plans import limits

MANY_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}

NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    limits.BROADCAST_BYTES: 0,
    limits.LITERAL_NAMES: 0,
}

LAYOUTS = {
    "summary": {},
    "rows": {limits.SUMMARY_WIDTH: 0, limits.WIDE_RATIO: 10**9},
    "columns": {limits.SUMMARY_WIDTH: 0, limits.WIDE_RATIO: 0},
    "joins": {limits.MODEL_VALUES: 0},
}


def to_spark_conf(settings: dict[str | limits.Limit, object]) -> dict[str, str]:
    return {
        getattr(setting, "key", setting): str(value)
        for setting, value in settings.items()
    }
