"""Unique and foreign key checks, run as queries before publishing since Parquet enforces neither.

Each check scans a table once for all of its constraints and aggregates values before joining.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    get,
    lit,
    struct,
)

from hearthlog.functions.text import null_if_empty
from hearthlog.ingest.cleaning import nullify_missing_values, drop_null_keys
from hearthlog.model.lookups import NATURAL_KEYS, STATUS_LOOKUPS
from hearthlog.operators.frames import union_all
from hearthlog.operators.skew import skew_join
from hearthlog.schemas import CAREGIVERS, CARELOGS, MODEL_SCHEMAS
from hearthlog.sources.scratch import materialize


class Key(NamedTuple):
    """A reference to a key column in a named table."""

    table: str
    column: str


class ForeignKey(NamedTuple):
    """A constraint requiring every non-null value of ``child`` to exist in ``parent``."""

    name: str
    child: Key
    parent: Key


def _foreign_key(name: str, child_table: str, parent_table: str) -> ForeignKey:
    column = MODEL_SCHEMAS[parent_table][0].name
    return ForeignKey(name, Key(child_table, column), Key(parent_table, column))


UNIQUE_KEYS = (
    *(Key(table, schema[0].name) for table, schema in MODEL_SCHEMAS.items()),
    *(Key(table, NATURAL_KEYS[table]) for table in STATUS_LOOKUPS),
)

# The model's foreign keys: constraint name, child table and parent table.
FOREIGN_KEYS = (
    _foreign_key("fk_caregiver_franchisor", "model_caregiver", "model_franchisor"),
    _foreign_key("fk_caregiver_agency", "model_caregiver", "model_agency"),
    _foreign_key("fk_caregiver_location", "model_caregiver", "model_locations"),
    _foreign_key("fk_caregiver_profile", "model_caregiver", "model_profile"),
    _foreign_key(
        "fk_caregiver_external", "model_caregiver", "model_external_identifier"
    ),
    _foreign_key(
        "fk_caregiver_app_status", "model_caregiver", "model_applicant_status"
    ),
    _foreign_key(
        "fk_caregiver_emp_status", "model_caregiver", "model_employment_status"
    ),
    _foreign_key("fk_visit_caregiver", "model_carevisit", "model_caregiver"),
    _foreign_key("fk_visit_agency", "model_carevisit", "model_agency"),
    _foreign_key("fk_visit_franchisor", "model_carevisit", "model_franchisor"),
)


def find_unique_key_violations(
    tables: Mapping[str, DataFrame], keys: Sequence[Key] = UNIQUE_KEYS
) -> DataFrame:
    """Return ``table_name, column_name, key_value, n_rows`` for each duplicate or null key value."""
    values = _unpivot_key_values(tables, enumerate(keys))
    counts = values.groupBy("check_no", "key_value").agg(count("*").alias("n_rows"))
    return counts.filter("n_rows > 1 OR key_value IS NULL").select(
        get(lit([key.table for key in keys]), "check_no").alias("table_name"),
        get(lit([key.column for key in keys]), "check_no").alias("column_name"),
        "key_value",
        "n_rows",
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return ``constraint_name, key_value, n_rows`` for each value missing from its parent table."""
    child_values = _unpivot_key_values(
        tables, enumerate(key.child for key in foreign_keys)
    ).dropna()
    parent_values = _unpivot_key_values(
        tables, enumerate(key.parent for key in foreign_keys)
    )
    counts = child_values.groupBy("check_no", "key_value").agg(
        count("*").alias("n_rows")
    )
    return counts.join(parent_values, ["check_no", "key_value"], "left_anti").select(
        get(lit([key.name for key in foreign_keys]), "check_no").alias(
            "constraint_name"
        ),
        "key_value",
        "n_rows",
    )


def find_model_violations(model: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, column_name, key_value, n_rows, problem`` for each constraint violation."""
    position = array_position(
        lit([key.name for key in FOREIGN_KEYS]), col("constraint_name")
    )
    index = position.cast("int") - 1
    orphans = find_orphan_keys(model).select(
        get(lit([key.child.table for key in FOREIGN_KEYS]), index).alias("table_name"),
        get(lit([key.child.column for key in FOREIGN_KEYS]), index).alias(
            "column_name"
        ),
        "key_value",
        "n_rows",
        col("constraint_name").alias("problem"),
    )
    return (
        find_unique_key_violations(model)
        .withColumn("problem", lit("not unique"))
        .unionByName(orphans)
    )


def find_violating_rows(
    model: Mapping[str, DataFrame], violations: DataFrame
) -> dict[str, DataFrame]:
    """Return each violating row once, by table, given the stored ``find_model_violations`` output."""
    # Safe to collect: there is at most one row per model constraint.
    violated_columns = (
        violations.groupBy("table_name").agg(collect_set("column_name")).collect()
    )
    return {
        name: _filter_violating_rows(
            model[name], columns, violations.filter(col("table_name") == name)
        )
        for name, columns in violated_columns
    }


def _filter_violating_rows(
    df: DataFrame, columns: Sequence[str], violations: DataFrame
) -> DataFrame:
    flagged = df
    for column in columns:
        invalid_values = violations.filter(col("column_name") == column).select(
            col("key_value").cast(df.schema[column].dataType).alias(column),
            lit(True).alias(f"_breaks_{column}"),
        )
        flagged = skew_join(flagged, invalid_values, [column], df.columns[0], "left")
    has_violation = reduce(or_, [col(f"_breaks_{column}") for column in columns])
    return flagged.filter(has_violation).select(df.columns)


def find_incoming_key_conflicts(
    raw_caregivers: DataFrame, raw_carelogs: DataFrame, caregivers: DataFrame
) -> DataFrame:
    """Find unique key violations from inserting raw records as is, and one location row per name."""
    named_locations = caregivers.filter("locations_id IS NOT NULL").select(
        "locations_id", null_if_empty("location_name")
    )
    tables = {
        "caregiver_feed": nullify_missing_values(raw_caregivers, CAREGIVERS.narrowed()),
        "carelog_feed": nullify_missing_values(raw_carelogs, CARELOGS.narrowed()),
        "model_locations": named_locations.distinct(),
    }
    keys = [
        Key("caregiver_feed", CAREGIVERS.key),
        Key("carelog_feed", CARELOGS.key),
        Key("model_locations", "locations_id"),
    ]
    return find_unique_key_violations(tables, keys)


def find_incoming_orphan_keys(
    raw_caregivers: DataFrame, raw_carelogs: DataFrame, model: Mapping[str, DataFrame]
) -> DataFrame:
    """Find foreign key values not yet in the model, among raw records that have a primary key."""
    caregivers = nullify_missing_values(
        drop_null_keys(raw_caregivers, CAREGIVERS), CAREGIVERS
    )
    incoming = {
        "incoming_model_caregiver": caregivers.withColumnRenamed(
            "status", "employment_status"
        ),
        "incoming_model_carevisit": nullify_missing_values(
            drop_null_keys(raw_carelogs, CARELOGS), CARELOGS
        ),
    }

    def to_natural_key(key: ForeignKey) -> ForeignKey:
        column = NATURAL_KEYS.get(key.parent.table, key.parent.column)
        child = Key(f"incoming_{key.child.table}", column)
        return ForeignKey(key.name, child, Key(key.parent.table, column))

    return find_orphan_keys(
        {**model, **incoming}, [to_natural_key(key) for key in FOREIGN_KEYS]
    )


def find_franchisor_conflicts(caregivers: DataFrame, carelogs: DataFrame) -> DataFrame:
    """Find staged agency-franchisor pairs that differ from the agency's most frequent franchisor.

    No constraint limits an agency to one franchisor, and such rows split the agency in every rollup.
    """
    columns = ["agency_id", "franchisor_id"]
    pairs = caregivers.select(columns).unionByName(carelogs.select(columns)).dropna()
    pair_counts = materialize(pairs.groupBy(columns).agg(count("*").alias("n_rows")))
    most_frequent = F.min(struct((-col("n_rows")).alias("minus_rows"), "franchisor_id"))
    agency_stats = pair_counts.groupBy("agency_id").agg(
        most_frequent["franchisor_id"].alias("usual_franchisor_id"),
        F.sum("n_rows").alias("agency_rows"),
    )
    return pair_counts.join(agency_stats, "agency_id").filter(
        "franchisor_id != usual_franchisor_id"
    )


def _unpivot_key_values(
    tables: Mapping[str, DataFrame], checks: Iterable[tuple[int, Key]]
) -> DataFrame:
    """Unpivot every checked column into ``check_no, key_value`` rows."""
    structs_by_table = defaultdict(list)
    for check_no, key in checks:
        struct_expr = (
            f"struct({check_no} AS check_no, string({key.column}) AS key_value)"
        )
        structs_by_table[key.table].append(struct_expr)
    return union_all(
        tables[table].selectExpr(f"inline(array({', '.join(structs)}))")
        for table, structs in structs_by_table.items()
    )
