"""Inspect a DataFrame's size and sources from its query plan, without running a Spark job."""

from pyspark.sql import DataFrame


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files of ``df``, in bytes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_plan_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def count_input_scans(df: DataFrame) -> int:
    """Count the scans in the logical plan of ``df``."""
    return df._jdf.queryExecution().analyzed().collectLeaves().size()


def estimate_scan_tasks(df: DataFrame) -> int:
    """Estimate how many tasks Spark would use to scan the input files, given enough cores."""
    return estimate_input_bytes(df) // df.sparkSession._jconf.filesOpenCostInBytes() + 1


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a file scan with only row-wise operations, so its order is fixed."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "Generate", "SubqueryAlias", "View"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def will_be_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return _estimate_plan_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold
