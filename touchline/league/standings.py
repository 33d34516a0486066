"""League tables, standings progression, leaderboards and league membership changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    first,
    lit,
    min_by,
    rank,
    struct,
)

from touchline.functions.scores import goal_margin, points
from touchline.functions.seasons import start_year
from touchline.operators.matches import (
    appearances,
    distinct_appearances,
    filter_not_null,
    is_played,
    played_appearances,
)
from touchline.operators.ordered import OrderedRows
from touchline.operators.ranking import add_rank
from touchline.operators.sizing import estimate_partitions
from touchline.operators.skew import detect_hot_keys
from touchline.schema import STATISTICS

STANDINGS_KEYS = ("League", "Season")
RANKING_COLUMNS = ("Points", "GoalDifference", "GoalsFor")


def build_league_tables(matches: DataFrame) -> DataFrame:
    """Build the table for each league and season. Teams tied on points, goal difference and goals share a rank."""
    margin = goal_margin()
    team_totals = (
        played_appearances(
            filter_not_null(matches, *STANDINGS_KEYS),
            *STANDINGS_KEYS,
            "Team",
            "GoalsFor",
            "GoalsAgainst",
        )
        .groupBy(*STANDINGS_KEYS, "Team")
        .agg(
            count("*").alias("Played"),
            count_if(margin > 0).alias("Wins"),
            count_if(margin == 0).alias("Draws"),
            count_if(margin < 0).alias("Losses"),
            F.sum("GoalsFor").alias("GoalsFor"),
            F.sum("GoalsAgainst").alias("GoalsAgainst"),
            F.sum(margin).alias("GoalDifference"),
            F.sum(points()).alias("Points"),
        )
    )
    return add_rank(
        team_totals,
        STANDINGS_KEYS,
        RANKING_COLUMNS,
        detect_hot_keys(matches, STANDINGS_KEYS),
    )


def compute_table_progression(matches: DataFrame) -> DataFrame:
    """Compute each team's running totals after every dated match, ranking teams at the same match number."""
    played = filter_not_null(matches, *STANDINGS_KEYS, "Date").filter(is_played())
    team_matches = appearances(
        played, *STANDINGS_KEYS, "Team", "Date", "MatchID", "GoalsFor", "GoalsAgainst"
    )
    running_totals = OrderedRows.of(
        team_matches, [*STANDINGS_KEYS, "Team"], ["Date", "MatchID"]
    ).with_running_totals(
        MatchNumber=lit(1),
        Points=points(),
        GoalDifference=goal_margin(),
        GoalsFor=col("GoalsFor"),
    )
    totals = running_totals.rows.select(
        *STANDINGS_KEYS, "Team", "MatchNumber", "MatchID", "Date", *RANKING_COLUMNS
    )
    return add_rank(
        totals,
        [*STANDINGS_KEYS, "MatchNumber"],
        RANKING_COLUMNS,
        detect_hot_keys(matches, STANDINGS_KEYS),
        estimate_partitions(team_matches),
    )


def build_leaderboards(matches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` teams per season across all leagues for goals and each statistic, including ties.

    Spark applies the rank limit within each task before the shuffle.
    """
    team_matches = filter_not_null(
        appearances(matches, "Season", "Team", "GoalsFor", *STATISTICS),
        "Season",
        "Team",
    )
    totals = team_matches.groupBy("Season", "Team").agg(
        F.sum("GoalsFor").alias("Goals"),
        *[F.sum(name).alias(name) for name in STATISTICS],
    )
    rank_window = Window.partitionBy("Season", "Measure").orderBy(desc("Total"))
    return (
        totals.unpivot(["Season", "Team"], ["Goals", *STATISTICS], "Measure", "Total")
        .filter("Total > 0")
        .withColumn("Place", rank().over(rank_window))
        .filter(col("Place") <= top_n)
        .select("Season", "Measure", "Team", "Total", col("Place").cast("long"))
    )


def find_league_moves(matches: DataFrame) -> DataFrame:
    """Find year-over-year changes in a team's main league, such as promotions and relegations.

    A team's main league is the one it has the most appearances in that season, including matches without a score.
    """
    team_matches = filter_not_null(
        distinct_appearances(matches, *STANDINGS_KEYS, "Team"), *STANDINGS_KEYS, "Team"
    )
    match_counts = (
        team_matches.groupBy(*STANDINGS_KEYS, "Team")
        .agg(count("*").alias("Uses"))
        .withColumn("Year", start_year())
    )
    main_leagues = (
        filter_not_null(match_counts, "Year")
        .groupBy("Team", "Season", "Year")
        .agg(min_by("League", struct(-col("Uses"), "League")).alias("ToLeague"))
    )
    prev_year_window = Window.partitionBy("Team").orderBy("Year").rangeBetween(-1, -1)
    moves = main_leagues.select(
        "Team",
        "Season",
        first("ToLeague").over(prev_year_window).alias("FromLeague"),
        "ToLeague",
    )
    return moves.filter("FromLeague != ToLeague")
