"""SCD Type 2 history of caregiver agencies and statuses, which the staging table overwrites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, struct, when

from hearthlog.functions.calendar import week_number, week_start
from hearthlog.model.entities import ACTIVE_STATUS
from hearthlog.operators.running import max_before, sum_before
from hearthlog.policy import STANDARD, Policy
from hearthlog.schemas import INGESTED_AT
from hearthlog.sources.scratch import materialize

TRACKED_FIELDS = ("agency_id", "status", "applicant_status")


def status_history(caregivers: DataFrame, records: DataFrame) -> DataFrame:
    """Build numbered versions of each caregiver's tracked fields, with ``valid_from`` and ``valid_to``.

    The staged row comes first, then the typed ``records`` ordered by ``arrival_no``. A record that
    differs from the previous one starts a new version; the current version has a null ``valid_to``.
    """
    state_expr = f"struct({', '.join(TRACKED_FIELDS)}) AS state"
    incoming = records.selectExpr(
        "caregiver_id",
        "true AS is_sent",
        "arrival_no",
        "received_at AS valid_from",
        state_expr,
    )
    staged = caregivers.selectExpr(
        "caregiver_id", "false", "0L", INGESTED_AT, state_expr
    )
    keys = ["caregiver_id"]
    order = ["is_sent", "arrival_no"]
    with_previous = max_before(
        incoming.union(staged), keys, order, previous=struct(*order, "state")
    )
    changes = materialize(
        with_previous.filter("NOT state <=> previous.state").drop("previous")
    )
    numbered = sum_before(changes, keys, order, n_earlier=lit(1))

    # Each change opens a new version and closes the previous one.
    boundaries = numbered.selectExpr(
        "caregiver_id",
        """stack(2,
            n_earlier + 1, state, valid_from, NULL,
            n_earlier, NULL, NULL, valid_from
        ) AS (version_no, state, valid_from, valid_to)""",
    )
    return (
        boundaries.filter("version_no > 0")
        .groupBy("caregiver_id", col("version_no").cast("int").alias("version_no"))
        .agg(*[F.max(name).alias(name) for name in ("state", "valid_from", "valid_to")])
        .select("caregiver_id", "version_no", "state.*", "valid_from", "valid_to")
    )


def status_as_of_clock_in(visits: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each started visit to the highest ``status_history`` version known at clock-in.

    Versions and visits are unioned into one timeline per caregiver to avoid a many-to-many join.
    The version columns are null if no version existed at clock-in.
    """
    versions = history.selectExpr(
        "caregiver_id",
        "valid_from AS in_at",
        "struct(version_no, agency_id AS home_agency_id, status) AS version",
    )
    started_visits = visits.filter("in_at IS NOT NULL").select(
        "caregiver_id", "in_at", "carelog_id"
    )
    timeline = materialize(
        versions.unionByName(started_visits, allowMissingColumns=True)
    )
    # Versions have a null carelog_id, so they sort before visits with the same timestamp.
    order = ["in_at", "carelog_id", "version"]
    matched = max_before(timeline, ["caregiver_id"], order, known=col("version"))
    was_active = when(isnotnull("known"), col("known.status").eqNullSafe(ACTIVE_STATUS))
    return matched.filter("carelog_id IS NOT NULL").select(
        "carelog_id", "caregiver_id", "in_at", "known.*", was_active.alias("was_active")
    )


def count_staff_changes(history: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Count changes to active headcount per agency and week from ``status_history``.

    A caregiver whose first record is active counts as ``hired`` in that week. Existing caregivers
    are ``activated``, ``deactivated``, or transferred while active. An agency's net change over
    all weeks therefore equals its current active headcount.
    """
    states = history.select(
        "caregiver_id",
        "version_no",
        "agency_id",
        col("status").eqNullSafe(ACTIVE_STATUS).alias("is_active"),
        week_number("valid_from", policy.time_zone).alias("week_no"),
    )
    previous_states = states.selectExpr(
        "caregiver_id",
        "version_no + 1 AS version_no",
        "agency_id AS old_agency_id",
        "is_active AS was_active",
    )
    is_transfer = "was_active AND is_active AND NOT agency_id <=> old_agency_id"
    # Transition name -> (agency column it is attributed to, SQL condition).
    transitions = {
        "hired": ("agency_id", "is_active AND was_active IS NULL"),
        "activated": ("agency_id", "is_active AND NOT was_active"),
        "deactivated": ("old_agency_id", "was_active AND NOT is_active"),
        "transferred_in": ("agency_id", is_transfer),
        "transferred_out": ("old_agency_id", is_transfer),
    }
    stack_args = ", ".join(
        f"'{name}', {agency}, {cond}" for name, (agency, cond) in transitions.items()
    )
    return (
        states.join(previous_states, ["caregiver_id", "version_no"], "left")
        .selectExpr(
            "week_no",
            f"stack({len(transitions)}, {stack_args}) AS (move, agency_id, happened)",
        )
        .filter("happened")
        .groupBy(
            "agency_id", week_start("week_no", policy.time_zone).alias("week_start")
        )
        .agg(*[count_if(col("move") == name).alias(name) for name in transitions])
    )
