"""Deduplicate matches, handling both exact duplicates and matches re-entered under a new ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from touchline.operators.skew import join_lookup
from touchline.schema import STATISTIC_COLUMNS, UNKNOWN
from touchline.sources.storage import checkpoint

MATCH_KEY = ("Date", "HomeTeam", "AwayTeam")

# Fall back to MatchID when a key column is null, so the row is grouped only with its own duplicates.
_NULL_KEY_FALLBACK_ID = (
    f"if({' OR '.join(f'{name} IS NULL' for name in MATCH_KEY)}, MatchID, NULL)"
)


def select_most_complete_records(matches: DataFrame) -> DataFrame:
    """Return the most complete record for each match, with its source row and ID counts.

    Rows are deduplicated on date, home team and away team. The record with the most known
    statistics is kept, with ties broken by lowest MatchID.

    Duplicates are rare, so candidates are identified by counting key hashes, and only those
    wide rows are compared in full.
    """
    hashed = matches.withColumn(
        "KeyHash", xxhash64(*MATCH_KEY, expr(_NULL_KEY_FALLBACK_ID))
    )
    duplicate_hashes = checkpoint(
        hashed.groupBy("KeyHash").count().filter("count > 1").select("KeyHash")
    )
    unique, duplicates = (
        join_lookup(hashed, duplicate_hashes, ["KeyHash"], how)
        for how in ("left_anti", "left_semi")
    )
    unique_with_counts = unique.selectExpr(
        *matches.columns, "1L AS SourceRows", "1L AS SourceIds"
    )
    return unique_with_counts.unionByName(
        _resolve_duplicates(duplicates.drop("KeyHash"))
    )


def _resolve_duplicates(matches: DataFrame) -> DataFrame:
    known_stat_count = " + ".join(
        f"if({name} != {UNKNOWN}, 1, 0)" for name in STATISTIC_COLUMNS
    )
    distinct_records = matches.groupBy(*matches.columns).agg(count("*").alias("Copies"))
    deduplicated = distinct_records.groupBy(
        *MATCH_KEY, expr(_NULL_KEY_FALLBACK_ID).alias("LoneID")
    ).agg(
        expr(
            f"min_by(struct({', '.join(matches.columns)}), (-({known_stat_count}), MatchID)) AS Entry"
        ),
        F.sum("Copies").alias("SourceRows"),
        count("*").alias("SourceIds"),
    )
    return deduplicated.select("Entry.*", "SourceRows", "SourceIds")
