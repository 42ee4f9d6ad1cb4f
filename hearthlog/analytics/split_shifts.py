"""Reconstruct split shifts from logs that reference an earlier segment as their parent.

``logs`` is ``entities.with_model_names``: all staged logs, with or without a caregiver. The split
flag is ignored because it is not always consistent with the parent references.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct

from hearthlog.functions import visits as V
from hearthlog.functions.exact import sum_micros, to_minutes
from hearthlog.operators.graphs import resolve_parent_chains
from hearthlog.operators.skew import skew_join
from hearthlog.sources.scratch import materialize


def find_chain_roots(logs: DataFrame) -> DataFrame:
    """Return the root and depth of the parent chain for each log that has a parent.

    ``outcome`` is ``root`` if the chain ends at a log without a parent, ``dangling`` if it ends at
    a log whose parent is not staged, and ``cycle`` (null ``root_id`` and ``depth``) if it loops.
    """
    child_logs = logs.selectExpr("carelog_id", "parent_id AS node").filter(
        "node IS NOT NULL"
    )
    return skew_join(
        child_logs, _resolve_parent_chains(logs), ["node"], "carelog_id", "left"
    ).selectExpr(
        "carelog_id",
        "coalesce(outcome, 'dangling') AS outcome",
        "if(outcome = 'cycle', NULL, coalesce(last_node, carelog_id)) AS root_id",
        "int(if(outcome IS NULL, 0, steps + 1)) AS depth",
    )


def compute_shift_totals(logs: DataFrame) -> DataFrame:
    """Aggregate each connected component of two or more logs, keyed by its smallest log id.

    A log has at most one parent, so logs are connected if and only if their parent chains end at
    the same node.
    """
    segments = logs.selectExpr(
        "carelog_id",
        "caregiver_id",
        "in_at",
        "out_at",
        "parent_id IS NOT NULL AS has_parent",
        "coalesce(parent_id, carelog_id) AS node",
    )
    return (
        skew_join(
            segments, _resolve_parent_chains(logs), ["node"], "carelog_id", "left"
        )
        .filter("has_parent OR last_node IS NOT NULL")
        .groupBy(coalesce("last_node", "carelog_id").alias("shift"))
        .agg(
            F.min("carelog_id").alias("shift_id"),
            count("*").alias("pieces"),
            count_distinct("caregiver_id").alias("caregivers"),
            F.min("in_at").alias("first_in_at"),
            F.max("out_at").alias("last_out_at"),
            to_minutes(sum_micros(V.worked_micros())).alias("worked_mins"),
        )
        .filter("pieces > 1")
        .drop("shift")
    )


def _resolve_parent_chains(logs: DataFrame) -> DataFrame:
    """Run ``resolve_parent_chains`` on the distinct logs that are referenced as a parent."""
    parent_ids = materialize(logs.selectExpr("parent_id AS node").dropna().distinct())
    nodes = logs.selectExpr("carelog_id AS node", "parent_id AS parent")
    return resolve_parent_chains(nodes.join(parent_ids, "node", "left_semi"))
