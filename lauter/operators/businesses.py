"""Entity resolution: cluster listings by business and merge each cluster into a golden record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.functions.contacts import real_phone, web_site
from lauter.functions.flags import all_non_empty
from lauter.functions.text import empty_to_null
from lauter.operators.components import connected_components
from lauter.operators.joins import with_group_totals
from lauter.operators.ranking import first_per_group, most_frequent_per_group
from lauter.scratch import materialize

# Each column is resolved independently to its most frequent value.
VOTED_COLUMNS = ("name", "brewery_type", "phone", "website_url")

# Taken from a single listing to keep the coordinates consistent with the city.
LOCATION_COLUMNS = ("city", "state", "country", "latitude", "longitude")


def cluster_listings(listings: DataFrame) -> DataFrame:
    """Add `cluster_id` (the smallest id connected by shared phones or sites) and `cluster_size`.

    Listings that share a phone or site are represented by their smallest id, the `hub`. Only a
    listing with two different hubs adds an edge to the graph, so a phone number shared by a
    million listings is a single node.
    """
    listings = materialize(listings)
    # Sites contain a dot and phone numbers do not, so their values cannot collide.
    contact = F.explode(F.array(real_phone("phone"), web_site("website_url"))).alias(
        "contact"
    )
    shared_contacts = with_group_totals(
        listings.select("id", contact).dropna(),
        ["contact"],
        [F.min("id").alias("hub"), F.count("*").alias("users")],
        spread_by="id",
        having=F.col("users") > 1,
    )
    edges = materialize(
        shared_contacts.groupBy("id").agg(
            F.min("hub").alias("a"), F.max("hub").alias("b")
        )
    )
    labelled_edges = edges.join(
        connected_components(edges), F.col("a") == F.col("node"), "left"
    )
    clusters = with_group_totals(
        labelled_edges.select("id", F.coalesce("component", "a").alias("component")),
        ["component"],
        [F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")],
        spread_by="id",
    )
    return listings.join(clusters.drop("component"), "id", "left").withColumns(
        {
            "cluster_id": F.coalesce("cluster_id", "id"),
            "cluster_size": F.coalesce("cluster_size", F.lit(1)),
        }
    )


def build_golden_records(clustered_listings: DataFrame) -> DataFrame:
    """Build one record per cluster from `cluster_listings`. Singletons skip the majority vote.

    The location comes from the listing identified by `location_id`, chosen by preferring members
    with coordinates, then the latest ingestion timestamp, then the smallest id.
    """
    members = materialize(clustered_listings)
    is_singleton = F.col("cluster_size") == 1
    singletons = members.filter(is_singleton).withColumns(
        {c: empty_to_null(c) for c in VOTED_COLUMNS}
    )

    matched_listings = members.filter(~is_singleton)
    field_values = matched_listings.unpivot(
        "cluster_id", list(VOTED_COLUMNS), "field", "value"
    )
    most_frequent_values = (
        most_frequent_per_group(
            field_values.filter(all_non_empty("value")),
            ["cluster_id", "field"],
            ["value"],
        )
        .groupBy("cluster_id")
        .pivot("field", list(VOTED_COLUMNS))
        .agg(F.min("value"))
    )
    location_order = [F.desc("has_geolocation"), F.desc("ingestion_timestamp"), "id"]
    locations = first_per_group(
        matched_listings.drop(*VOTED_COLUMNS), ["cluster_id"], location_order
    )

    return singletons.unionByName(
        locations.join(most_frequent_values, "cluster_id", "left")
    ).select(
        "cluster_id",
        "cluster_size",
        *VOTED_COLUMNS,
        F.col("id").alias("location_id"),
        *LOCATION_COLUMNS,
    )
