"""Entity resolution for provider ids. Names are not used, as unrelated hospitals share them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.parsing import all_not_null
from wardstar.operators.cleaning import nullify_missing_markers
from wardstar.operators.components import connected_components
from wardstar.operators.joins import lookup_join
from wardstar.scratch import materialize


def link_identities(raw_hospitals: DataFrame) -> DataFrame:
    """Group providers that are transitively linked by a shared phone number or site.

    A site is an address plus ZIP code. Each group is identified by its smallest provider id.
    """
    records = nullify_missing_markers(raw_hospitals).where(all_not_null("provider_id"))
    members = connected_components(_build_edges(records))
    groups = members.groupBy("component").agg(
        F.min("vertex").alias("group_id"), F.count("*").alias("group_size")
    )
    linked = lookup_join(members, groups, ["component"]).withColumnRenamed(
        "vertex", "provider_id"
    )
    return (
        records.select("provider_id")
        .distinct()
        .join(linked, "provider_id", "left")
        .select(
            "provider_id",
            F.coalesce("group_id", "provider_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _build_edges(records: DataFrame) -> DataFrame:
    """For each shared contact, build an edge from every provider to the smallest provider id.

    A phone number shared by n providers therefore yields n edges instead of one per pair.
    """
    contacts = F.array(F.array("phone_number"), F.array("address", "zip_code"))
    provider_contacts = records.select(
        "provider_id", F.explode(contacts).alias("contact")
    ).where(F.forall("contact", F.isnotnull))
    shared_contacts = materialize(
        provider_contacts.groupBy("contact")
        .agg(F.min("provider_id").alias("first"), F.max("provider_id").alias("last"))
        .where(F.col("first") != F.col("last"))
    )
    edges = lookup_join(provider_contacts, shared_contacts, ["contact"])
    return edges.select(F.col("provider_id").alias("a"), F.col("first").alias("b"))
