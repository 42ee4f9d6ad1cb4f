"""Build the model's caregiver and visit tables. Personal fields and note text remain in staging."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from hearthlog.model.lookups import build_status_lookups
from hearthlog.schemas import MODEL_SCHEMAS

# The only employment status that counts as active. Other spellings, such as "Active", do not.
ACTIVE_STATUS = "active"

# Maps staged visit log columns to their model column names.
_VISIT_COLUMN_NAMES = {
    "start_datetime": "start_at",
    "end_datetime": "end_at",
    "clock_in_actual_datetime": "in_at",
    "clock_out_actual_datetime": "out_at",
    "status": "status_code",
    "split": "is_split",
    "general_comment_char_count": "comment_chars",
}


def build_caregiver_table(
    caregivers: DataFrame, lookups: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Build ``model_caregiver`` from staged caregivers, replacing status labels with ids.

    ``lookups`` supplies the two status lookups; by default they are built from ``caregivers``.
    """
    lookups = lookups or build_status_lookups(caregivers)
    return (
        caregivers.withColumns(
            {
                "external_id": expr("nullif(external_id, '')"),
                "employment_status": col("status"),
                "is_active": col("status").eqNullSafe(ACTIVE_STATUS),
            }
        )
        .join(broadcast(lookups["model_applicant_status"]), "applicant_status", "left")
        .join(
            broadcast(lookups["model_employment_status"]), "employment_status", "left"
        )
        .select(MODEL_SCHEMAS["model_caregiver"].fieldNames())
    )


def with_model_names(carelogs: DataFrame) -> DataFrame:
    """Rename staged log columns to their model names and convert an empty ``parent_id`` to null."""
    renamed = carelogs.withColumnsRenamed(_VISIT_COLUMN_NAMES)
    if "parent_id" not in renamed.columns:
        return renamed
    return renamed.withColumn("parent_id", expr("nullif(parent_id, '')"))


def build_visit_table(carelogs: DataFrame) -> DataFrame:
    """Build ``model_carevisit`` from staged logs with a ``caregiver_id``. Codes are not decoded."""
    visits = with_model_names(carelogs).filter("caregiver_id IS NOT NULL")
    return visits.selectExpr(*MODEL_SCHEMAS["model_carevisit"].fieldNames())
