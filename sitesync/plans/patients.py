"""Patient record linkage: matching registrations of the same person across sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
)

from sitesync.catalog import PATIENTS
from sitesync.functions.text import clean_code, clean_name, null_if_empty
from sitesync.operators.components import connected_components
from sitesync.operators.joins import lookup_join
from sitesync.operators.near_matches import find_near_matches
from sitesync.sources.store import save_table
from sitesync.sources.tables import read_site_table
from sitesync.sources.workspace import materialize


def similar_patient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate registrations: same birth date and a name edit distance of 1 or 2."""
    name_counts = materialize(
        _load_registrations(spark, data_dir)
        .dropna(subset=["dob", "name"])
        .groupBy("dob", "name")
        .agg(count_distinct("registration").alias("records"))
    )
    pairs = find_near_matches(name_counts, "dob", "name").toDF(
        "dob", "name_a", "name_b", "distance"
    )
    for side in "ab":
        side_counts = name_counts.toDF("dob", f"name_{side}", f"records_{side}")
        pairs = lookup_join(pairs, side_counts, ["dob", f"name_{side}"], "inner")
    return pairs.select("dob", "name_a", "name_b", "distance", "records_a", "records_b")


def link_patients_across_sites(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a cross-site patient index that identifies each person by their lowest registration key.

    Registrations match if they share a card number, or both a name and a birth date. Matching is
    transitive.
    """
    registrations = materialize(_load_registrations(spark, data_dir).distinct())
    components = connected_components(
        _build_match_edges(registrations)
    ).withColumnRenamed("node", "registration")
    linked = materialize(components)
    persons = linked.groupBy("component").agg(
        F.min("registration").alias("person"), count("*").alias("registrations")
    )
    members = lookup_join(linked, persons, ["component"])

    person_key = coalesce("person", "registration")
    all_registrations = (
        registrations.select("registration")
        .distinct()
        .join(members, "registration", "left")
    )
    patient_index = all_registrations.select(
        "registration.*",
        person_key["source_site"].alias("person_site"),
        person_key["patient_master_id"].alias("person_master_id"),
        coalesce("registrations", lit(1)).alias("registrations"),
    )
    return save_table(patient_index, output_dir, "patient_index")


def _load_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    patients = read_site_table(spark, data_dir, PATIENTS).dropna(
        subset=["patient_master_id"]
    )
    return patients.select(
        struct("source_site", "patient_master_id").alias("registration"),
        clean_code("patient_id").alias("card"),
        clean_name("patient_name").alias("name"),
        null_if_empty(col("dob")).alias("dob"),
    )


def _build_match_edges(registrations: DataFrame) -> DataFrame:
    """Link each registration to the lowest one with the same match key, avoiding an all-pairs join."""
    # Card keys use an empty birth date, so they can never collide with name keys.
    card_key = struct(col("card").alias("mark"), lit("").alias("dob"))
    name_key = struct(col("name").alias("mark"), "dob")
    match_keys = registrations.select(
        "registration", inline(array(card_key, name_key))
    ).dropna()
    representatives = (
        match_keys.groupBy("mark", "dob")
        .agg(F.min("registration").alias("b"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = lookup_join(match_keys, representatives, ["mark", "dob"], "inner")
    return edges.select(col("registration").alias("a"), "b")


JOBS = (similar_patient_names, link_patients_across_sites)
