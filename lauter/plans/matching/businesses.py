"""Listing matching by shared phone number, website or web host."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.contacts import web_host
from lauter.operators.businesses import build_golden_records, cluster_listings
from lauter.plans.cleaning.records import current_listings
from lauter.schemas import CITY_KEYS


def website_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings, cities and countries for each shared host, such as a chain or platform."""
    host_city_counts = (
        current_listings(spark, data_dir)
        .withColumn("host", web_host("website_url"))
        .filter(F.col("host").isNotNull())
        .groupBy("host", *CITY_KEYS)
        .count()
    )
    return (
        host_city_counts.groupBy("host")
        .agg(
            F.sum("count").alias("n_listings"),
            F.count("*").alias("n_cities"),
            F.count_distinct("country").alias("n_countries"),
        )
        .filter(F.col("n_listings") > 1)
    )


def listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into businesses by transitively matching phone numbers and websites."""
    contacts = current_listings(spark, data_dir).select("id", "phone", "website_url")
    return cluster_listings(contacts).select("id", "cluster_id", "cluster_size")


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record for each business in `listing_clusters`."""
    listings = current_listings(spark, data_dir).drop(
        "address", "postal_code", "hash_merge"
    )
    return build_golden_records(cluster_listings(listings))
