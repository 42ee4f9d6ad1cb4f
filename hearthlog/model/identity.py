"""Identity resolution: find caregiver accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, count_distinct, posexplode

from hearthlog.functions.text import normalise_email
from hearthlog.operators.graphs import connected_components
from hearthlog.operators.skew import skew_join
from hearthlog.sources.scratch import materialize


def linked_accounts(caregivers: DataFrame) -> DataFrame:
    """Return ``caregiver_id, person_id`` for staged accounts that are linked to another account.

    Accounts are linked, directly or transitively, by a shared profile id, external id or email
    address. The ``person_id`` is the smallest ``caregiver_id`` among the linked accounts.
    """
    components = connected_components(_build_identity_edges(caregivers))
    person_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("person_id"))
    )
    resolved = skew_join(components, person_ids, ["component"], "node")
    return resolved.selectExpr("node AS caregiver_id", "person_id")


def with_person_id(df: DataFrame, account_links: DataFrame) -> DataFrame:
    """Add each caregiver's ``person_id``, falling back to ``caregiver_id`` for unlinked accounts."""
    joined = df.join(account_links, "caregiver_id", "left")
    return joined.withColumn("person_id", coalesce("person_id", "caregiver_id"))


def identity_groups(caregivers: DataFrame) -> DataFrame:
    """Return every staged account with its ``person_id`` and that person's account and agency counts."""
    components = connected_components(_build_identity_edges(caregivers)).toDF(
        "caregiver_id", "component"
    )
    accounts = caregivers.join(components, "caregiver_id", "left").selectExpr(
        "caregiver_id", "agency_id", "coalesce(component, caregiver_id) AS component"
    )
    person_stats = accounts.groupBy("component").agg(
        F.min("caregiver_id").alias("person_id"),
        count("*").alias("n_accounts"),
        count_distinct("agency_id").alias("n_agencies"),
    )
    joined = skew_join(
        accounts, materialize(person_stats), ["component"], "caregiver_id"
    )
    return joined.select("caregiver_id", "person_id", "n_accounts", "n_agencies")


def _build_identity_edges(caregivers: DataFrame) -> DataFrame:
    """Link accounts sharing an identifier to their smallest ``caregiver_id``, avoiding all-pairs edges."""
    values = array("profile_id", "external_id", normalise_email("email"))
    identifiers = caregivers.select(
        "caregiver_id", posexplode(values).alias("kind", "identifier")
    )
    identifiers = identifiers.filter("identifier != ''")
    shared_identifiers = materialize(
        identifiers.groupBy("kind", "identifier")
        .agg(F.min("caregiver_id").alias("first_holder"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    matched = skew_join(
        identifiers, shared_identifiers, ["kind", "identifier"], "caregiver_id"
    )
    return matched.selectExpr("caregiver_id AS a", "first_holder AS b")
