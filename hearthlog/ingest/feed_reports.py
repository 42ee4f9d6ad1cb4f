"""Data profiling and dry-run load reports for feed deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    struct,
    when,
)

from hearthlog.functions.text import concat_matching_names, null_if_empty
from hearthlog.ingest.cleaning import (
    get_invalid_records,
    nullify_missing_values,
    drop_null_keys,
    cast_fields,
)
from hearthlog.operators import sketches
from hearthlog.operators.frames import alias_columns, sum_columns
from hearthlog.schemas import Feed
from hearthlog.sources.scratch import materialize

# 2**14 registers give a standard error of 0.8%.
_PROFILE_SKETCH_LG_K = 14


def ingest_counts(feed: Feed) -> dict[str, Column]:
    """Build aggregates counting ``cast_fields`` rows with a key, without one, and keyed but bad."""
    return {
        "accepted": count(feed.key),
        "skipped": count_if(isnull(feed.key)),
        "bad_rows": count_if(isnotnull(feed.key) & col("is_bad")),
    }


def find_type_violations(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per value that causes an export to be rejected, for the sender to correct."""
    violations = get_invalid_records(drop_null_keys(raw, feed), feed).select(
        "*", inline_outer("bad_values")
    )
    return violations.selectExpr(
        "arrival_no", "column_name", "export_id", f"{feed.key} AS row_key", "raw_value"
    )


def build_load_report(raw: DataFrame, feed: Feed) -> DataFrame:
    """Report each export's ``ingest_counts``, distinct key count and whether it would load."""
    counts = ingest_counts(feed)
    per_key = (
        cast_fields(raw, feed)
        .groupBy("export_id", feed.key)
        .agg(*alias_columns(counts))
    )
    return (
        per_key.groupBy("export_id")
        .agg(*sum_columns(counts), count(feed.key).alias("distinct_keys"))
        .select("export_id", "accepted", "skipped", "distinct_keys", "bad_rows")
        .withColumn("loaded", col("bad_rows") == 0)
    )


def build_change_log(
    stage: DataFrame, records: DataFrame, feed: Feed, order_by: Sequence[str]
) -> DataFrame:
    """Classify each key as ``inserted``, ``updated`` or ``unchanged``, and list changed columns.

    ``records`` must already be typed. Only the latest record per key is compared with the stage
    table, so reverted changes are not reported.
    """
    latest = materialize(
        records.groupBy(feed.key).agg(
            count("*").alias("times_sent"),
            max_by(struct(*feed.attributes), struct(*order_by)).alias("sent"),
        )
    )
    # If the incoming keys are small enough to broadcast, only matching stage rows are shuffled.
    staged = stage.join(latest, feed.key, "left_semi").withColumn(
        "is_staged", lit(True)
    )
    changed_cols = concat_matching_names(
        {c: expr(f"NOT {c} <=> sent.{c}") for c in feed.attributes}
    )
    change_kind = (
        when(isnull("is_staged"), "inserted")
        .when(isnull("changed_columns"), "unchanged")
        .otherwise("updated")
    )
    return (
        latest.join(staged, feed.key, "left")
        .withColumn(
            "changed_columns", when(col("is_staged"), null_if_empty(changed_cols))
        )
        .select(
            feed.key, "times_sent", change_kind.alias("change_kind"), "changed_columns"
        )
    )


def profile_fields(raw: DataFrame, feed: Feed) -> DataFrame:
    """Compute each field's missing count, maximum length and approximate distinct count.

    All fields are profiled in one scan, using a fixed-size HyperLogLog sketch per field.
    """
    summaries = {"n_rows": sketches.count()}
    for name in feed.fields:
        summaries[f"{name}_count"] = sketches.count(name)
        summaries[f"{name}_length"] = sketches.Summary(F.max(length(name)), F.max)
        summaries[f"{name}_values"] = sketches.hll_sketch(name, _PROFILE_SKETCH_LG_K)
    profiles = ", ".join(f"""struct(
            '{name}' AS column_name,
            n_rows,
            n_rows - {name}_count AS n_missing,
            {name}_length AS max_length,
            hll_sketch_estimate({name}_values) AS est_distinct
        )""" for name in feed.fields)
    summary = sketches.summarise(nullify_missing_values(raw, feed), [], **summaries)
    return summary.selectExpr(f"inline(array({profiles}))")
