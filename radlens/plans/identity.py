"""Patient identity clusters: register rows that describe the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radlens.functions.dates import parse_iso_date
from radlens.operators.graph import connected_components
from radlens.sources.readers import read_table


def normalized_name(col: str) -> Column:
    """Trimmed, inner white space collapsed to one space, lower case; accents and order kept."""
    c = F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(c, r"(?U)\s+", " "))


def build_identity_clusters(patients: DataFrame) -> DataFrame:
    """patient_id, cluster_id (smallest id of the component), cluster_size."""
    nodes = patients.select(F.col("patient_id").alias("node")).distinct()
    keyed = patients.select(F.col("patient_id").alias("node"),
                            normalized_name("name").alias("n"), parse_iso_date("dob").alias("d"))
    memberships = (keyed.where(F.col("n").isNotNull() & F.col("d").isNotNull())
                   .select("node", F.struct("n", "d").alias("key")))
    components = connected_components(nodes, memberships)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("patient_id"), F.col("component").alias("cluster_id"), "cluster_size")


def patient_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identity clusters of the patient register (see :func:`build_identity_clusters`)."""
    return build_identity_clusters(read_table(spark, source_dir, "patients"))


def misspelt_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of patient ids whose name and birth date differ by one inserted, deleted or replaced character."""
    return build_misspelt_pairs(read_table(spark, source_dir, "patients"))


def build_misspelt_pairs(patients: DataFrame) -> DataFrame:
    """``patient_id`` and ``other_patient_id`` (the larger) of every pair of entries one edit apart.

    An entry is the lower-cased name with single spaces, and the birth date.
    Each entry is filed under itself and under what is left when any one of its
    characters is deleted. Two entries one edit apart share such a key, so no
    other pairs are compared; the edit distance then confirms them.
    """
    entries = (patients.select("patient_id", normalized_name("name").alias("name"), parse_iso_date("dob").cast("string").alias("dob"))
               .where("name != '' AND dob IS NOT NULL")
               .select("patient_id", F.concat_ws("|", "name", "dob").alias("entry")).distinct())
    size = F.length("entry")
    left = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(i.alias("place"), F.xxhash64(
        F.when(i == 0, F.col("entry")).otherwise(F.concat(F.substring("entry", F.lit(1), i - 1), F.substring("entry", i + 1, size)))).alias("key")))
    # place 0 is the whole entry; both sides of the join read the same shuffled keys
    keys = (entries.select("entry").distinct().select("entry", F.explode(left).alias("cut"))
            .select("entry", "cut.place", "cut.key").repartition("key"))
    one, other = keys.alias("one"), keys.alias("other")
    replaced = "one.place = other.place AND one.entry < other.entry"
    shortened = "one.place > 0 AND other.place = 0"
    # Spark takes the keys for as small as the register's file and would collect them for a broadcast
    near = (one.join(other.hint("merge"), F.col("one.key") == F.col("other.key"))
            .where(f"({replaced}) OR ({shortened})")
            .select("one.entry", F.col("other.entry").alias("other"))
            .where(F.levenshtein("entry", "other") == 1).distinct())
    others = entries.select(F.col("patient_id").alias("other_id"), F.col("entry").alias("other"))
    ids = near.join(entries.hint("merge"), "entry").join(others.hint("merge"), "other")
    return (ids.where("patient_id != other_id")
            .select(F.least("patient_id", "other_id").alias("patient_id"), F.greatest("patient_id", "other_id").alias("other_patient_id")).distinct())
