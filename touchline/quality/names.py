"""Detect team name variants that split a club's totals. The source has no club ID, so the name is the only key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from touchline.functions.names import normalize_name
from touchline.operators.edit_distance import find_one_edit_pairs
from touchline.operators.matches import distinct_appearances, filter_not_null
from touchline.operators.skew import join_lookup
from touchline.sources.storage import checkpoint


def _count_name_occurrences(
    matches: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    team_appearances = filter_not_null(
        distinct_appearances(matches, *group_cols, "Team"), *group_cols, "Team"
    )
    return team_appearances.groupBy(*group_cols, "Team").agg(
        count("*").alias("Appearances")
    )


def find_name_variants(matches: DataFrame) -> DataFrame:
    """Map each team name to the most frequent spelling among variants that differ only in case or spacing."""
    name_counts = checkpoint(
        _count_name_occurrences(matches).withColumn("NameKey", normalize_name("Team"))
    )
    preferred_names = name_counts.groupBy("NameKey").agg(
        min_by("Team", struct(-col("Appearances"), "Team")).alias("PreferredName"),
        count("*").alias("Spellings"),
    )
    name_mapping = join_lookup(name_counts, preferred_names, ["NameKey"])
    return name_mapping.select(
        "Team", "NameKey", "PreferredName", "Appearances", "Spellings"
    )


def find_similar_names(matches: DataFrame) -> DataFrame:
    """Return all pairs of team names in the same league with a Levenshtein distance of 1."""
    return find_one_edit_pairs(
        _count_name_occurrences(matches, ["League"]), "Team", within=["League"]
    ).selectExpr(
        "League",
        "A.Team AS TeamA",
        "B.Team AS TeamB",
        "A.Appearances AS AppearancesA",
        "B.Appearances AS AppearancesB",
    )
