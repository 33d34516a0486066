"""Entity resolution for club names.

Spellings that differ only in case, whitespace, accents or punctuation resolve to the same club. A name that is one
edit or transposition from a more frequent name may be a typo or a different club. The schedule disambiguates: a typo
appears in the club's league seasons, on dates when the club has no other match, and never as the opponent of a
similarly named club. Each match contributes evidence to a single score, regardless of the name's match count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    log,
    max_by,
    min_by,
    struct,
    when,
)

from touchline.functions.names import fold_name
from touchline.functions.seasons import season_dates
from touchline.operators.edit_distance import find_one_edit_pairs
from touchline.operators.matches import (
    appearances,
    distinct_matches,
    filter_not_null,
    get_source_columns,
)
from touchline.operators.skew import join_lookup
from touchline.operators.totals import Outcomes, rollup_aggregates, team_totals
from touchline.sources.storage import checkpoint

# The score is the log-odds that a name is a typo. The prior is _NAME_SIMILARITY_SCORE plus the log of the
# club-to-candidate name frequency ratio, with the ratio capped at _TYPO_FREQUENCY_RATIO.
_NAME_SIMILARITY_SCORE = 1.0
_TYPO_FREQUENCY_RATIO = 20
# Per-match weights: within the club's league seasons, outside them, and on a date when the club has another match.
_FITS, _ELSEWHERE, _CLASHES = 1.0, -2.1, -2.5

_SCHEDULE_COLUMNS = ("MatchID", "League", "Season", "Date", "Team", "Opponent")
_CLUB_SEASON_KEYS = ["Club", "League", "Season"]


def resolve_club_identities(
    matches: DataFrame, updates: DataFrame | None = None
) -> DataFrame:
    """Return one row per spelling (Team) in the matches or updates, with its resolved club and Appearances count.

    ClubID is the normalized club name and ClubName its most frequent spelling. `Link` classifies each
    spelling as `preferred`, `variant` or `typo`. An update counts toward Appearances only if it changes
    the teams, date, season or league.
    """
    all_versions = (
        matches
        if updates is None
        else matches.unionByName(updates, allowMissingColumns=True)
    )
    fixtures = checkpoint(
        distinct_matches(all_versions, *get_source_columns(*_SCHEDULE_COLUMNS))
    )
    team_appearances = filter_not_null(
        appearances(fixtures, *_SCHEDULE_COLUMNS), "Team"
    )
    appearance_counts = team_appearances.groupBy("Team").agg(
        count("*").alias("Appearances")
    )
    spellings = checkpoint(appearance_counts.withColumn("Name", fold_name("Team")))

    resolved = join_lookup(
        spellings, _find_misspellings(team_appearances, spellings), ["Name"], "left"
    ).selectExpr(
        "Team",
        "Appearances",
        "coalesce(Club, Name) AS ClubID",
        "Club IS NOT NULL AS IsTypo",
    )
    preferred_name = min_by("Team", struct("IsTypo", -col("Appearances"), "Team"))
    link_type = "CASE WHEN IsTypo THEN 'typo' WHEN Team = ClubName THEN 'preferred' ELSE 'variant' END AS Link"
    clubs = checkpoint(resolved.groupBy("ClubID").agg(preferred_name.alias("ClubName")))
    return join_lookup(resolved, clubs, ["ClubID"]).selectExpr(
        "Team", "ClubID", "ClubName", link_type, "Appearances"
    )


def _find_misspellings(team_appearances: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return a (Name, Club) mapping from each misspelled normalized name to its club."""
    name_counts = spellings.groupBy("Name").agg(F.sum("Appearances").alias("Uses"))
    candidates = checkpoint(
        find_one_edit_pairs(name_counts.filter("Name != ''"), "Name", swaps=True)
        .selectExpr(
            "if(A.Uses < B.Uses, A, B) AS Rare", "if(A.Uses < B.Uses, B, A) AS Common"
        )
        .selectExpr(
            "Rare.Name AS Name",
            "Common.Name AS Club",
            "Common.Uses / Rare.Uses AS UseRatio",
        )
    )
    score = (
        _NAME_SIMILARITY_SCORE
        + log(least("UseRatio", lit(_TYPO_FREQUENCY_RATIO)))
        + col("Evidence")
    )
    ranking_key = when(score > 0, struct(score, "UseRatio", "Club"))
    best_candidates = (
        _schedule_evidence(team_appearances, spellings, candidates)
        .groupBy("Name")
        .agg(
            max_by("Club", ranking_key).alias("Club"),
            F.sum("Meetings").alias("Meetings"),
        )
    )
    return _resolve_typo_chains(
        checkpoint(
            best_candidates.filter("Club IS NOT NULL AND Meetings = 0").drop("Meetings")
        )
    )


def _schedule_evidence(
    team_appearances: DataFrame, spellings: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute the schedule score (`Evidence`) and head-to-head count (`Meetings`) per candidate (Name, Club) pair.

    Date conflicts count across all leagues. A club with several matches on one date is treated as a placeholder
    name for ad hoc teams, so another match on that date is not a conflict.
    """
    candidate_spellings = checkpoint(
        spellings.join(candidates, "Name", "left_semi").select("Team", "Name")
    )
    candidate_matches = checkpoint(
        join_lookup(team_appearances, candidate_spellings, ["Team"]).join(
            candidates, "Name"
        )
    )

    club_spellings = checkpoint(
        spellings.selectExpr("Team", "Name AS Club").join(
            candidates, "Club", "left_semi"
        )
    )
    club_appearances = join_lookup(team_appearances, club_spellings, ["Team"])
    club_seasons = checkpoint(
        club_appearances.select(*_CLUB_SEASON_KEYS, lit(True).alias("Fit")).distinct()
    )
    only_match_id = when(F.min("MatchID") == F.max("MatchID"), F.min("MatchID")).alias(
        "OnlyMatchID"
    )
    club_dates = checkpoint(
        club_appearances.groupBy("Club", "Date")
        .agg(only_match_id)
        .filter("OnlyMatchID IS NOT NULL")
    )

    has_conflict = col("OnlyMatchID") != col("MatchID")
    has_league_season = col("League").isNotNull() & col("Season").isNotNull()
    evidence = (
        when(has_conflict, _CLASHES)
        .when(col("Fit"), _FITS)
        .when(has_league_season, _ELSEWHERE)
        .otherwise(0)
    )
    return (
        join_lookup(
            join_lookup(candidate_matches, club_seasons, _CLUB_SEASON_KEYS, "left"),
            club_dates,
            ["Club", "Date"],
            "left",
        )
        .groupBy(*candidates.columns)
        .agg(
            F.sum(evidence.cast("decimal(3, 1)")).alias("Evidence"),
            count_if(fold_name("Opponent") == col("Club")).alias("Meetings"),
        )
    )


def _resolve_typo_chains(typos: DataFrame) -> DataFrame:
    """Resolve typos transitively to the root club. Name frequency never decreases along a chain, and chains are acyclic."""
    while True:
        next_hops = typos.join(typos.toDF("Club", "Further"), "Club", "left")
        if next_hops.filter("Further IS NOT NULL").isEmpty():
            return typos
        typos = checkpoint(
            next_hops.selectExpr("Name", "coalesce(Further, Club) AS Club")
        )


def club_totals(
    matches: DataFrame,
    identities: DataFrame,
    outcome_mode: Outcomes = Outcomes.PERSPECTIVE,
) -> DataFrame:
    """Compute season statistics per resolved club. Matches are pre-aggregated before the join to `identities`."""
    spelling_totals = team_totals(matches, ["Season", "Team"], outcome_mode).join(
        identities, "Team", "left"
    )
    totals = spelling_totals.groupBy("Season", "ClubID", "ClubName").agg(
        count("Team").alias("Spellings"), *rollup_aggregates()
    )
    return totals.withColumns(season_dates())
