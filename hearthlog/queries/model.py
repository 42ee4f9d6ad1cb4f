"""Normalised model queries: tables, key integrity, caregiver history and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from hearthlog.ingest.cleaning import get_loadable_records
from hearthlog.model import (
    dependencies,
    entities,
    history,
    identity,
    integrity,
    lookups,
)
from hearthlog.operators.frames import row_counts, union_with_label
from hearthlog.plans import model_build
from hearthlog.plans.stage_load import load_raw_records, open_stage
from hearthlog.plans.support import run_concurrently
from hearthlog.policy import STANDARD, Policy
from hearthlog.queries import sql_parts as sql
from hearthlog.queries.inputs import (
    stage_after_load,
    staged_caregivers,
    staged_carelogs,
    visits,
)
from hearthlog.schemas import CAREGIVERS, CARELOGS, FEEDS, MODEL_SCHEMAS, Feed
from hearthlog.sources.data_folder import DataFolder
from hearthlog.sources.scratch import materialize, scratch_path


def _read_stage_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return staged_caregivers(spark, data_dir), staged_carelogs(spark, data_dir)


def model_id_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids in the franchisor, agency, profile and external-identifier lookup tables."""
    tables = lookups.build_id_lookups(*_read_stage_tables(spark, data_dir))
    ids = {
        name: df.selectExpr(f"{lookups.NATURAL_KEYS[name]} AS lookup_id")
        for name, df in tables.items()
    }
    return union_with_label(ids, "table_name")


MODEL_ID_LOOKUPS_SQL = """
    FROM (
        SELECT 'model_franchisor' AS table_name, franchisor_id AS lookup_id FROM stage_caregivers
        UNION SELECT 'model_franchisor', franchisor_id FROM stage_carelogs
        UNION SELECT 'model_agency', agency_id FROM stage_caregivers
        UNION SELECT 'model_agency', agency_id FROM stage_carelogs
        UNION SELECT 'model_profile', profile_id FROM stage_caregivers
        UNION SELECT 'model_external_identifier', nullif(external_id, '') FROM stage_caregivers
    ) WHERE lookup_id IS NOT NULL"""


def model_status_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employment and applicant status labels with their surrogate keys."""
    tables = lookups.build_status_lookups(staged_caregivers(spark, data_dir))
    labels = union_with_label(
        {name: df.toDF("status_id", "label") for name, df in tables.items()},
        "table_name",
    )
    return labels.select("table_name", "label", "status_id")


MODEL_STATUS_LOOKUPS_SQL = """
    SELECT *, rank() OVER (PARTITION BY table_name ORDER BY label)::SMALLINT AS status_id
    FROM (
        SELECT 'model_employment_status' AS table_name, status AS label FROM stage_caregivers
        UNION SELECT 'model_applicant_status', applicant_status FROM stage_caregivers
    ) WHERE label IS NOT NULL"""


def model_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the caregiver location lookup, resolving conflicting names by taking the maximum."""
    return lookups.build_location_lookup(staged_caregivers(spark, data_dir))


MODEL_LOCATIONS_SQL = """
    SELECT locations_id, max(location_name) FILTER (location_name != '') AS name
    FROM stage_caregivers GROUP BY ALL HAVING locations_id IS NOT NULL"""


def model_caregiver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the caregiver table with status ids and an active flag, excluding PII columns."""
    return entities.build_caregiver_table(staged_caregivers(spark, data_dir))


MODEL_CAREGIVER_SQL = """
    SELECT caregiver_id, franchisor_id, agency_id, locations_id, profile_id,
        nullif(external_id, '') AS external_id,
        if(applicant_status IS NULL, NULL, dense_rank() OVER (ORDER BY applicant_status))::SMALLINT
            AS applicant_status_id,
        if(status IS NULL, NULL, dense_rank() OVER (ORDER BY status))::SMALLINT
            AS employment_status_id,
        status IS NOT DISTINCT FROM 'active' AS is_active
    FROM stage_caregivers"""


def model_carevisit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit logs that have a caregiver id, with model column names and no note text."""
    return visits(spark, data_dir)


MODEL_CAREVISIT_SQL = f"SELECT {', '.join(MODEL_SCHEMAS['model_carevisit'].fieldNames())} FROM {sql.VISITS}"


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in both stage tables and the two entity tables derived from them."""
    caregivers, carelogs = _read_stage_tables(spark, data_dir)
    return row_counts(
        {
            CAREGIVERS.stage_name: caregivers,
            CARELOGS.stage_name: carelogs,
            "model_caregiver": entities.build_caregiver_table(caregivers),
            "model_carevisit": entities.build_visit_table(carelogs),
        }
    )


TABLE_ROW_COUNTS_SQL = """
    SELECT 'stage_caregivers' AS table_name, count(*) AS n_rows FROM stage_caregivers
    UNION ALL SELECT 'stage_carelogs', count(*) FROM stage_carelogs
    UNION ALL SELECT 'model_caregiver', count(*) FROM stage_caregivers
    UNION ALL SELECT 'model_carevisit', count(caregiver_id) FROM stage_carelogs"""


def rebuild_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and publish the nine model tables; return row and key violation counts."""
    root = scratch_path(spark, "model")
    return model_build.rebuild_model(
        *_read_stage_tables(spark, data_dir), root
    ).summary(spark)


_LOOKUP_ENTRIES = f"""
    SELECT table_name, lookup_id AS lookup_key, NULL AS name FROM ({MODEL_ID_LOOKUPS_SQL})
    UNION ALL SELECT table_name, label, NULL FROM ({MODEL_STATUS_LOOKUPS_SQL})
    UNION ALL SELECT 'model_locations', locations_id, name FROM ({MODEL_LOCATIONS_SQL})"""
REBUILD_MODEL_SQL = f"""
    WITH sizes AS (
        SELECT table_name, count(*) AS n_rows FROM ({_LOOKUP_ENTRIES}) GROUP BY ALL
        UNION ALL ({TABLE_ROW_COUNTS_SQL})
    ), strays AS (
        SELECT count(caregiver_id)
        FROM stage_carelogs ANTI JOIN stage_caregivers USING (caregiver_id)
    )
    SELECT table_name, coalesce(n_rows, 0) AS n_rows,
        if(table_name = 'model_carevisit', (FROM strays), 0) AS n_violations,
        (FROM strays) = 0 AS published
    FROM (SELECT unnest({list(MODEL_SCHEMAS)}) AS table_name) LEFT JOIN sizes USING (table_name)"""


def refresh_model_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model, load the raw records, and refresh the model only if key checks pass."""
    folder = DataFolder(spark, data_dir)
    warehouse_dir = scratch_path(spark, "warehouse")

    def load_feed(feed: Feed) -> DataFrame:
        stage = open_stage(
            spark, f"{warehouse_dir}/stage", feed, start_from=folder.stage_path(feed)
        )
        return load_raw_records(folder.raw(feed), stage)

    model_build.rebuild_model(
        *_read_stage_tables(spark, data_dir), f"{warehouse_dir}/model"
    )
    return model_build.refresh_model(
        *run_concurrently(spark, load_feed, FEEDS), f"{warehouse_dir}/model"
    )


REFRESH_MODEL_GUARDED_SQL = f"""
    SELECT table_name, if(earlier.published, earlier.n_rows, NULL) AS rows_before,
        later.n_rows AS rows_built, later.published AS refreshed,
        if(refreshed, rows_built, rows_before) AS rows_after
    FROM ({REBUILD_MODEL_SQL}) AS earlier
    JOIN {sql.after_load(REBUILD_MODEL_SQL)} AS later USING (table_name)"""


def merge_model_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming ids, labels and names into stored lookups; flag added and unused entries."""
    folder = DataFolder(spark, data_dir)
    root = scratch_path(spark, "lookups")
    model_build.merge_lookups(*_read_stage_tables(spark, data_dir), root)
    caregivers = stage_after_load(folder, CAREGIVERS, *CAREGIVERS.attributes)
    carelogs = stage_after_load(folder, CARELOGS, "franchisor_id", "agency_id")
    return model_build.merge_lookups(materialize(caregivers), carelogs, root)


MERGE_MODEL_LOOKUPS_SQL = f"""
    SELECT table_name, lookup_key, coalesce(later.name, earlier.name) AS name,
        CASE WHEN earlier.lookup_key IS NULL THEN 'added'
            WHEN later.lookup_key IS NULL THEN 'unused' ELSE 'kept' END AS change_kind
    FROM ({_LOOKUP_ENTRIES}) AS earlier
    FULL JOIN {sql.after_load(_LOOKUP_ENTRIES)} AS later USING (table_name, lookup_key)"""


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and missing keys in the incoming feeds, and locations with multiple names.

    The load and the model build resolve these conflicts silently.
    """
    folder = DataFolder(spark, data_dir)
    return integrity.find_incoming_key_conflicts(
        folder.raw(CAREGIVERS), folder.raw(CARELOGS), folder.stage(CAREGIVERS)
    )


AUDIT_UNIQUE_KEYS_SQL = f"""
    SELECT *, count(*) AS n_rows
    FROM (
        SELECT 'caregiver_feed', 'caregiver_id', {sql.null_if_missing("caregiver_id")} FROM caregiver_feed
        UNION ALL SELECT 'carelog_feed', 'carelog_id', {sql.null_if_missing("carelog_id")} FROM carelog_feed
        UNION ALL SELECT 'model_locations', 'locations_id', locations_id FROM stage_caregivers
            WHERE locations_id IS NOT NULL GROUP BY locations_id, coalesce(location_name, '')
    ) AS keys (table_name, column_name, key_value)
    GROUP BY ALL HAVING n_rows > 1 OR key_value IS NULL"""


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids and labels in the raw records that are missing from the current model.

    Most will simply be added to their lookup table. However, a visit with an unknown caregiver
    blocks the next model refresh unless that caregiver is also loaded.
    """
    folder = DataFolder(spark, data_dir)
    current_model = model_build.build_model_tables(*_read_stage_tables(spark, data_dir))
    return integrity.find_incoming_orphan_keys(
        folder.raw(CAREGIVERS), folder.raw(CARELOGS), current_model
    )


_KNOWN_FROM_LOGS = ("agency_id", "franchisor_id")
AUDIT_FOREIGN_KEYS_SQL = sql.union_all(
    f"""
    SELECT '{name}' AS constraint_name, {sql.null_if_missing(column)} AS key_value, count(*) AS n_rows
    FROM {table} ANTI JOIN stage_caregivers USING ({column})
    {f"ANTI JOIN stage_carelogs USING ({column})" if column in _KNOWN_FROM_LOGS else ""}
    WHERE {sql.null_if_missing(sql.RAW_TABLES[table].key)} IS NOT NULL AND key_value IS NOT NULL
    GROUP BY ALL"""
    for name, table, column in [
        ("fk_caregiver_franchisor", "caregiver_feed", "franchisor_id"),
        ("fk_caregiver_agency", "caregiver_feed", "agency_id"),
        ("fk_caregiver_location", "caregiver_feed", "locations_id"),
        ("fk_caregiver_profile", "caregiver_feed", "profile_id"),
        ("fk_caregiver_external", "caregiver_feed", "external_id"),
        ("fk_caregiver_app_status", "caregiver_feed", "applicant_status"),
        ("fk_caregiver_emp_status", "caregiver_feed", "status"),
        ("fk_visit_caregiver", "carelog_feed", "caregiver_id"),
        ("fk_visit_agency", "carelog_feed", "agency_id"),
        ("fk_visit_franchisor", "carelog_feed", "franchisor_id"),
    ]
)


def agency_franchisor_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agencies with staged rows whose franchisor is not the agency's most frequent one."""
    return integrity.find_franchisor_conflicts(*_read_stage_tables(spark, data_dir))


AGENCY_FRANCHISOR_CONFLICTS_SQL = """
    SELECT agency_id, franchisor_id, count(*) AS n_rows,
        first(franchisor_id) OVER (agency ORDER BY n_rows DESC, franchisor_id)
            AS usual_franchisor_id,
        (sum(n_rows) OVER agency)::BIGINT AS agency_rows
    FROM (
        SELECT agency_id, franchisor_id FROM stage_caregivers
        UNION ALL SELECT agency_id, franchisor_id FROM stage_carelogs
    )
    WHERE agency_id IS NOT NULL AND franchisor_id IS NOT NULL
    GROUP BY 1, 2 WINDOW agency AS (PARTITION BY agency_id)
    QUALIFY franchisor_id != usual_franchisor_id"""


_AUDITED_COLUMNS = {
    CAREGIVERS.stage_name: CAREGIVERS.attributes,
    CARELOGS.stage_name: dependencies.CARELOG_CODES,
}


def audit_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check functional dependencies between staged columns and count the violating rows.

    An exact dependency suggests a lookup table, and one that nearly holds indicates bad rows.
    """
    audits = {
        name: dependencies.column_dependencies(stage_df, columns)
        for (name, columns), stage_df in zip(
            _AUDITED_COLUMNS.items(), _read_stage_tables(spark, data_dir)
        )
    }
    return union_with_label(audits, "table_name")


AUDIT_COLUMN_DEPENDENCIES_SQL = sql.union_all(
    f"""
    WITH names AS (SELECT unnest({list(columns)}) AS name), cells AS (
        SELECT {feed.key} AS row_key, unnest({list(columns)}) AS name,
            unnest([{", ".join(f"{name}::VARCHAR" for name in columns)}]) AS value
        FROM {feed.stage_name}
    ), per_value AS (
        SELECT a.name AS determinant, b.name AS dependent, count(*) AS n,
            count(DISTINCT b.value) AS kinds, list_max(map_values(histogram(b.value))) AS commonest
        FROM cells AS a JOIN cells AS b USING (row_key)
        WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY a.name, b.name, a.value
    )
    SELECT '{feed.stage_name}' AS table_name, determinant, dependent,
        coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_values,
        count(*) FILTER (kinds > 1) AS conflicting_values,
        coalesce(sum(n - commonest), 0)::BIGINT AS rows_to_fix, max(kinds) = 1 AS holds
    FROM names AS a(determinant) JOIN names AS b(dependent) ON determinant != dependent
    LEFT JOIN per_value USING (determinant, dependent) GROUP BY ALL"""
    for feed, columns in zip(FEEDS, _AUDITED_COLUMNS.values())
)


def caregiver_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of caregiver agency, employment status and applicant status.

    The stage table holds only the current state, so history is reconstructed from the raw feed.
    """
    folder = DataFolder(spark, data_dir)
    records = get_loadable_records(folder.raw(CAREGIVERS), CAREGIVERS)
    return history.status_history(folder.stage(CAREGIVERS), records)


CAREGIVER_STATUS_HISTORY_SQL = f"""
    WITH records AS (
        SELECT caregiver_id, NULL AS arrival_no, _ingested_at AS valid_from,
            [agency_id, status, applicant_status] AS state
        FROM stage_caregivers
        UNION ALL
        SELECT caregiver_id, arrival_no, received_at, [agency_id, status, applicant_status]
        FROM {sql.loadable("caregiver_feed", CAREGIVERS)}
    ), openings AS (
        FROM records QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY caregiver_id ORDER BY arrival_no NULLS FIRST)
    )
    SELECT caregiver_id, (row_number() OVER own)::INT AS version_no, state[1] AS agency_id,
        state[2] AS status, state[3] AS applicant_status, valid_from,
        lead(valid_from) OVER own AS valid_to
    FROM openings WINDOW own AS (PARTITION BY caregiver_id ORDER BY arrival_no NULLS FIRST)"""


def visit_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the caregiver's active status and agency as of clock-in for each started visit.

    The current roster would misclassify past visits by caregivers who later left or transferred.
    """
    folder = DataFolder(spark, data_dir)
    carelogs = stage_after_load(
        folder, CARELOGS, "caregiver_id", "clock_in_actual_datetime"
    )
    assigned_visits = entities.with_model_names(carelogs).filter(
        "caregiver_id IS NOT NULL"
    )
    return history.status_as_of_clock_in(
        assigned_visits, caregiver_status_history(spark, data_dir)
    )


VISIT_STATUS_AS_OF_SQL = f"""
    SELECT carelog_id, v.caregiver_id, in_at, version_no, h.agency_id AS home_agency_id, h.status,
        if(version_no IS NULL, NULL, h.status IS NOT DISTINCT FROM 'active') AS was_active
    FROM {sql.logs_of(sql.UPSERTED_CARELOGS)} AS v
    LEFT JOIN ({CAREGIVER_STATUS_HISTORY_SQL}) AS h
        ON h.caregiver_id = v.caregiver_id AND valid_from <= in_at
    WHERE v.caregiver_id IS NOT NULL AND in_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY carelog_id ORDER BY version_no DESC) = 1"""


def staff_moves_by_agency(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Count caregiver hires, activations, deactivations and transfers by agency and week."""
    return history.count_staff_changes(
        materialize(caregiver_status_history(spark, data_dir)), policy
    )


STAFF_MOVES_BY_AGENCY_SQL = f"""
    WITH changes AS (
        SELECT {sql.week_of("valid_from")} AS week_start, agency_id AS new_agency,
            lag(agency_id) OVER own AS old_agency, (status = 'active') IS TRUE AS is_on,
            lag(is_on) OVER own AS was_on
        FROM ({CAREGIVER_STATUS_HISTORY_SQL})
        WINDOW own AS (PARTITION BY caregiver_id ORDER BY version_no)
        QUALIFY was_on IS DISTINCT FROM is_on OR old_agency IS DISTINCT FROM new_agency
    )
    SELECT agency_id, week_start,
        count(*) FILTER (gains AND was_on IS NULL) AS hired,
        count(*) FILTER (gains AND NOT was_on) AS activated,
        count(*) FILTER (NOT gains AND NOT is_on) AS deactivated,
        count(*) FILTER (gains AND was_on) AS transferred_in,
        count(*) FILTER (NOT gains AND is_on) AS transferred_out
    FROM (
        SELECT *, new_agency AS agency_id, true AS gains FROM changes WHERE is_on
        UNION ALL SELECT *, old_agency, false FROM changes WHERE was_on
    )
    GROUP BY ALL"""


def caregiver_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account to a person and count that person's accounts and agencies.

    People who work for several agencies have an account at each. Accounts are linked by a shared
    profile id, external id or e-mail address.
    """
    return identity.identity_groups(staged_caregivers(spark, data_dir))


CAREGIVER_IDENTITY_GROUPS_SQL = f"""
    WITH RECURSIVE held AS (
        SELECT caregiver_id, unnest([1, 2, 3]) AS kind,
            unnest([profile_id, external_id, {sql.ascii_lower("trim(email, ' ')")}]) AS identifier
        FROM stage_caregivers
    ), links AS (
        SELECT DISTINCT x.caregiver_id AS a, y.caregiver_id AS b
        FROM held AS x JOIN held AS y USING (kind, identifier) WHERE identifier != ''
    ), reach (caregiver_id, other) AS (
        SELECT caregiver_id, caregiver_id FROM stage_caregivers
        UNION SELECT caregiver_id, b FROM reach JOIN links ON a = other
    )
    SELECT caregiver_id, person_id, count(*) OVER person AS n_accounts,
        count(DISTINCT agency_id) OVER person AS n_agencies
    FROM (SELECT caregiver_id, min(other) AS person_id FROM reach GROUP BY ALL)
    JOIN stage_caregivers USING (caregiver_id)
    WINDOW person AS (PARTITION BY person_id)"""
