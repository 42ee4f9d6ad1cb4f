"""Build the model's seven lookup tables. Ids and labels are case- and whitespace-sensitive."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    raise_error,
    row_number,
    when,
    zeroifnull,
)

from hearthlog.functions.text import null_if_empty
from hearthlog.operators.frames import union_with_label
from hearthlog.schemas import MODEL_SCHEMAS

# Status ids are 16-bit integers. This bounds the size of a status lookup, so it is safe to broadcast.
MAX_STATUS_ID = 32_767

STATUS_LOOKUPS = ("model_employment_status", "model_applicant_status")

# Natural key of each lookup in the source feeds: the label for statuses, otherwise the id.
NATURAL_KEYS = {
    "model_franchisor": "franchisor_id",
    "model_agency": "agency_id",
    "model_profile": "profile_id",
    "model_external_identifier": "external_id",
    "model_employment_status": "employment_status",
    "model_applicant_status": "applicant_status",
    "model_locations": "locations_id",
}


def build_id_lookups(
    caregivers: DataFrame, carelogs: DataFrame
) -> dict[str, DataFrame]:
    """Build the franchisor, agency, profile and external id lookups from the staging tables.

    Franchisors and agencies also come from visit logs, including those without a caregiver. No
    feed provides their names, so ``name`` is null.
    """

    def build_org_lookup(column: str) -> DataFrame:
        ids = caregivers.select(column).unionByName(carelogs.select(column))
        return ids.dropna().distinct().withColumn("name", lit(None).cast("string"))

    external_ids = caregivers.select("external_id").filter("external_id != ''")
    return {
        "model_franchisor": build_org_lookup("franchisor_id"),
        "model_agency": build_org_lookup("agency_id"),
        "model_profile": caregivers.select("profile_id").dropna().distinct(),
        "model_external_identifier": external_ids.distinct(),
    }


def build_status_lookups(caregivers: DataFrame) -> dict[str, DataFrame]:
    """Build the employment and applicant status lookups, assigning ids from 1 in label order."""

    def build_lookup(source_col: str, label_col: str) -> DataFrame:
        labels = caregivers.select(col(source_col).alias(label_col)).dropna().distinct()
        return _assign_label_ids(labels, label_col, after=lit(0))

    return {
        "model_employment_status": build_lookup("status", "employment_status"),
        "model_applicant_status": build_lookup("applicant_status", "applicant_status"),
    }


def build_location_lookup(caregivers: DataFrame) -> DataFrame:
    """Return one row per location with the name that sorts last. Empty names are treated as null."""
    with_location = caregivers.filter("locations_id IS NOT NULL")
    names = with_location.select(
        "locations_id", null_if_empty("location_name").alias("name")
    )
    return names.groupBy("locations_id").agg(F.max("name").alias("name"))


def build_all_lookups(
    caregivers: DataFrame, carelogs: DataFrame
) -> dict[str, DataFrame]:
    """Build all seven lookups from the staging tables, keyed by table name."""
    return {
        **build_id_lookups(caregivers, carelogs),
        **build_status_lookups(caregivers),
        "model_locations": build_location_lookup(caregivers),
    }


def merge_lookup(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` into ``old``, preserving status ids and never overwriting a name with null."""
    key = NATURAL_KEYS[name]
    if name in STATUS_LOOKUPS:
        new_labels = new.select(key).join(old, key, "left_anti")
        max_id = zeroifnull(old.agg(F.max(f"{key}_id")).scalar())
        return old.unionByName(_assign_label_ids(new_labels, key, after=max_id))
    if "name" not in MODEL_SCHEMAS[name].fieldNames():
        return old.unionByName(new).distinct()
    joined = old.withColumnRenamed("name", "old_name").join(new, key, "full")
    return joined.select(key, coalesce("name", "old_name").alias("name"))


def diff_lookups(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare two versions of the lookups, classifying each key as ``added``, ``kept`` or ``unused``."""

    def union_lookups(lookups: Mapping[str, DataFrame], side: str) -> DataFrame:
        dfs = {
            name: df.selectExpr(
                f"{NATURAL_KEYS[name]} AS lookup_key",
                f"{'name' if 'name' in df.columns else 'string(NULL)'} AS {side}_name",
                f"true AS is_{side}",
            )
            for name, df in lookups.items()
        }
        return union_with_label(dfs, "table_name")

    change_kind = (
        when(isnull("is_old"), "added")
        .when(isnull("is_new"), "unused")
        .otherwise("kept")
    )
    joined = union_lookups(old, "old").join(
        union_lookups(new, "new"), ["table_name", "lookup_key"], "full"
    )
    return joined.select(
        "table_name",
        "lookup_key",
        coalesce("new_name", "old_name").alias("name"),
        change_kind.alias("change_kind"),
    )


def _assign_label_ids(labels: DataFrame, label_col: str, after: Column) -> DataFrame:
    # Cap the input to the single-partition window, allowing one extra label so overflow fails the job.
    candidates = labels.orderBy(label_col).limit(MAX_STATUS_ID + 1)
    candidate_id = after + row_number().over(Window.orderBy(label_col))
    overflow_error = raise_error(
        lit(f"more than {MAX_STATUS_ID} different values of {label_col}")
    )
    status_id = (
        when(candidate_id <= MAX_STATUS_ID, candidate_id)
        .otherwise(overflow_error)
        .cast("short")
    )
    return candidates.select(status_id.alias(f"{label_col}_id"), label_col)
