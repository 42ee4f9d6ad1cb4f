"""Tests for building, validating and publishing the data model."""

import pytest

from hearthlog import CAREGIVERS, CARELOGS
from hearthlog.model import integrity, lookups
from hearthlog.plans import model_build
from hearthlog.schemas import MODEL_SCHEMAS
from hearthlog.sources.table_set import TableSet
from tests.support import assert_rows, create_df


def stage(spark, caregivers, carelogs=()):
    return (
        create_df(spark, caregivers, CAREGIVERS.stage_schema),
        create_df(spark, carelogs, CARELOGS.stage_schema),
    )


def test_unknown_caregiver_blocks_publish_and_preserves_previous_model(spark, tmp_path):
    root = str(tmp_path)
    ann = {"caregiver_id": "ann", "status": "active", "external_id": ""}
    bo = {"caregiver_id": "bo", "status": "Active"}
    carelogs = [
        {"carelog_id": "v1", "caregiver_id": "ann"},
        {"carelog_id": "unassigned", "agency_id": "seen only here"},
    ]
    assert model_build.rebuild_model(*stage(spark, [ann, bo], carelogs), root).published

    orphan_carelog = {"carelog_id": "v2", "caregiver_id": "nobody"}
    result = model_build.rebuild_model(
        *stage(spark, [ann], [*carelogs, orphan_carelog]), root
    )
    assert not result.published
    assert {name: n for name, n in result.violations.items() if n} == {
        "model_carevisit": 1
    }
    blocked_tables = TableSet(spark, model_build.blocked_build_root(root))
    assert_rows(blocked_tables.read("model_carevisit").select("carelog_id"), [("v2",)])

    model = TableSet(spark, root)
    assert {name: model.read(name).schema for name in MODEL_SCHEMAS} == MODEL_SCHEMAS
    caregivers_df = model.read("model_caregiver").select(
        "caregiver_id", "external_id", "is_active"
    )
    assert_rows(caregivers_df, [("ann", None, True), ("bo", None, False)])
    assert_rows(model.read("model_carevisit").select("carelog_id"), [("v1",)])
    assert_rows(model.read("model_agency"), [("seen only here", None)])


def test_detects_primary_unique_and_foreign_key_violations(spark):
    rows = {
        "model_agency": [("a", None), ("a", "again"), (None, None)],
        "model_employment_status": [(1, "active"), (2, "active")],
        "model_caregiver": [
            {"caregiver_id": "sound", "agency_id": "a", "employment_status_id": 1},
            {
                "caregiver_id": "twice wrong",
                "profile_id": "p",
                "applicant_status_id": 9,
            },
        ],
    }
    model = {
        name: create_df(spark, rows.get(name, []), schema)
        for name, schema in MODEL_SCHEMAS.items()
    }
    violations_df = integrity.find_model_violations(model)
    assert_rows(
        violations_df,
        [
            ("model_agency", "agency_id", "a", 2, "not unique"),
            ("model_agency", "agency_id", None, 1, "not unique"),
            ("model_employment_status", "employment_status", "active", 2, "not unique"),
            ("model_caregiver", "profile_id", "p", 1, "fk_caregiver_profile"),
            (
                "model_caregiver",
                "applicant_status_id",
                "9",
                1,
                "fk_caregiver_app_status",
            ),
        ],
    )
    violating_rows = integrity.find_violating_rows(model, violations_df)
    assert violating_rows.keys() == rows.keys()
    assert_rows(violating_rows["model_agency"], rows["model_agency"])
    assert_rows(
        violating_rows["model_caregiver"].select("caregiver_id"), [("twice wrong",)]
    )


def test_merge_lookups_preserves_ids_and_names(spark, tmp_path):
    initial_rows = [
        {"status": "on leave", "locations_id": "1", "location_name": "East"},
        {"status": "retired", "locations_id": "2", "location_name": "West"},
    ]
    updated_rows = [
        {"status": "active", "locations_id": "1", "location_name": ""},
        {"status": "retired", "locations_id": "2", "location_name": "North"},
    ]
    model_build.merge_lookups(*stage(spark, initial_rows), str(tmp_path))
    for _ in range(2):
        model_build.merge_lookups(*stage(spark, updated_rows), str(tmp_path))
        merged_tables = TableSet(spark, str(tmp_path))
        statuses = [(1, "on leave"), (2, "retired"), (3, "active")]
        assert_rows(merged_tables.read("model_employment_status"), statuses)
        assert_rows(
            merged_tables.read("model_locations"), [("1", "East"), ("2", "North")]
        )


def test_status_id_overflow_raises(spark):
    labels_df = spark.range(lookups.MAX_STATUS_ID + 5).selectExpr(
        "string(id) AS status"
    )
    status_lookups = lookups.build_status_lookups(
        labels_df.selectExpr("*", "status AS applicant_status")
    )
    with pytest.raises(Exception, match="more than 32767 different values"):
        status_lookups["model_employment_status"].collect()
