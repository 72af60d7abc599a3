"""Entity resolution for companies that appear under several spellings, names and filer codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    levenshtein,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    struct,
)

from ledgermill.functions.file_names import filer_code
from ledgermill.functions.names import deletion_hashes, name_key
from ledgermill.functions.text import ascii_lower, strip_text
from ledgermill.operators.graphs import connected_components
from ledgermill.operators.skew import lookup_join, skew_join
from ledgermill.schemas import TEXT_TAG
from ledgermill.scratch import materialize


def _count_filings_by_name(documents: DataFrame) -> DataFrame:
    return documents.groupBy("company_name").agg(count("*").alias("filings"))


def company_name_variants(documents: DataFrame) -> DataFrame:
    """Map each name to its most frequent variant, ignoring differences in case, spacing, punctuation and form."""
    keyed = materialize(
        _count_filings_by_name(documents).withColumn(
            "name_key", name_key(col("company_name"))
        )
    )
    # A name without letters or digits forms its own group; it cannot collide with another name's key.
    names = keyed.withColumn(
        "group", coalesce(nullif("name_key", lit("")), "company_name")
    )
    groups = names.groupBy("group").agg(
        count("*").alias("variants"),
        min_by("company_name", struct(-col("filings"), "company_name")).alias(
            "canonical_name"
        ),
    )
    return skew_join(names, groups, ["group"]).drop("group")


def similar_company_names(documents: DataFrame) -> DataFrame:
    """Find all pairs of names at Levenshtein distance 1, measured in code points.

    Two names differ by a substitution if deleting the same position from both gives the same string, and by an
    insertion if a deletion from one gives the other. Joining on hashes of these deletion variants yields only true
    matches, barring hash collisions, so the cost scales with the length of the names and the size of the output.
    """
    new_columns = {
        "id": monotonically_increasing_id(),
        "hashes": deletion_hashes(col("company_name")),
    }
    names = materialize(_count_filings_by_name(documents).withColumns(new_columns))
    deletions = names.selectExpr(
        "id", "posexplode(slice(hashes, 1, size(hashes) - 1)) AS (place, rest)"
    )
    full_hashes = names.selectExpr("id", "element_at(hashes, -1) AS rest")

    substitutions = deletions.join(
        deletions.withColumnRenamed("id", "other"), ["rest", "place"]
    ).filter(col("id") < col("other"))
    insertions = deletions.join(full_hashes.withColumnRenamed("id", "other"), "rest")
    candidates = (
        substitutions.select("id", "other")
        .union(insertions.select("id", "other"))
        .distinct()
    )

    name_lookup = names.select("id", struct("company_name", "filings"))
    pairs = skew_join(
        skew_join(candidates, name_lookup.toDF("id", "one"), ["id"]),
        name_lookup.toDF("other", "two"),
        ["other"],
    )
    first = least("one", "two")
    second = greatest("one", "two")
    return pairs.filter(
        levenshtein("one.company_name", "two.company_name", 1) == 1
    ).select(
        first["company_name"].alias("name_a"),
        second["company_name"].alias("name_b"),
        first["filings"].alias("filings_a"),
        second["filings"].alias("filings_b"),
    )


def company_identity_groups(elements: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Assign each filer code to its connected component, where codes are linked by shared company names."""
    filer = filer_code(col("file_name")).alias("filer")
    name_concepts = concept_map.filter(col("field") == "company_name")
    filer_names = (
        lookup_join(
            elements.filter(col("tag") == TEXT_TAG),
            name_concepts,
            ["name"],
            "left_semi",
        )
        .select(filer, ascii_lower(strip_text(col("text"))).alias("company"))
        .filter(col("company") != "")
        .distinct()
    )
    # Linking each code to the smallest code for its name gives the same components as linking all pairs.
    hubs = filer_names.groupBy("company").agg(F.min("filer").alias("hub"))
    edges = (
        skew_join(filer_names, hubs, ["company"])
        .filter(col("filer") != col("hub"))
        .select("filer", "hub")
    )

    filers = (
        elements.select("file_name")
        .distinct()
        .groupBy(filer)
        .agg(count("*").alias("files"))
    )
    members = filers.join(
        connected_components(edges).toDF("filer", "leader"), "filer", "left"
    )
    members = members.withColumn("leader", coalesce("leader", "filer"))
    groups = members.groupBy("leader").agg(
        F.min("filer").alias("group_code"),
        count("*").alias("group_filers"),
        F.sum("files").alias("group_files"),
    )
    return skew_join(members, groups, ["leader"]).drop("leader", "files")
