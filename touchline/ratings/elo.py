"""Elo ratings, computed by replaying each league's played matches in Date and MatchID order.

Leagues that fit in a single task are processed in parallel. Longer histories are split into segments
that are also replayed in parallel, each from an estimate of its teams' opening ratings. The estimates are
then corrected iteratively until each segment's opening ratings match the preceding closing ratings.

Matches are shuffled into segments once. Later iterations shuffle only ratings and replay only segments whose opening
ratings changed. Each iteration finalizes at least one more segment, so the result matches a sequential replay.
Because the influence of an earlier rating decays by a few percent per match, estimation errors decay as well,
and a history with thousands of segments converges in far fewer iterations than it has segments.
"""

import logging
import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, lag, lit, max_by, when

from touchline.operators.groups import (
    ROWS_PER_TASK,
    GroupSizes,
    cogroup_by_keys,
    register_module_by_value,
)
from touchline.operators.matches import filter_not_null, played_matches
from touchline.operators.ordered import SEGMENT, assign_segments
from touchline.schema import AWAY, GOAL_COLUMNS, HOME
from touchline.session import SHUFFLE_PARTITIONS_KEY, temporary_settings
from touchline.sources.storage import checkpoint, materialize

register_module_by_value(__name__)

log = logging.getLogger(__name__)

OPENING_RATING = 1500.0
# The maximum rating change per match, and the rating difference that makes a team a 10 to 1 favourite.
K_FACTOR = 20.0
RATING_SCALE = 400.0

# Convergence tolerance: the maximum difference in a team's rating across a segment boundary.
_SEAM_TOLERANCE = 1e-9
# Approximate iterations needed for errors to decay. Speculative replay only helps with more segments than this.
_PASSES_TO_FORGET = 16

_MATCH_ORDER = ["Date", "MatchID"]
_REPLAY_SCHEMA = (
    f"League string, {SEGMENT} int, Team string, Played long, "
    "Opening double, Rating double, PeakRating double, Forgetting double"
)


def elo_ratings(matches: DataFrame, task_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Return matches played, final rating and peak rating per league and team. Ratings carry across seasons."""
    match_cols = ("League", "Date", HOME.team, AWAY.team)
    results = played_matches(
        filter_not_null(matches, "League", "Date"), *match_cols, *GOAL_COLUMNS
    ).selectExpr(
        "MatchID",
        *match_cols,
        f"(sign({HOME.goals} - {AWAY.goals}) + 1) / 2 AS HomeScore",
    )
    # Counting raw rows scans a single column and gives an upper bound on each league's size.
    sizes = GroupSizes.measure(
        filter_not_null(matches, "League"), ["League"], task_rows
    )
    small_leagues = sizes.fitting(results).withColumn(SEGMENT, lit(0))
    replays = small_leagues.groupBy("League").applyInPandas(
        lambda pdf: _replay_segment(pdf, {}), _REPLAY_SCHEMA
    )
    ratings = replays.select("League", "Team", "Played", "Rating", "PeakRating")
    if not sizes.oversized_rows:
        return ratings
    num_segments = math.ceil(sizes.oversized_rows / task_rows)
    return ratings.unionByName(
        _replay_in_segments(sizes.oversized(results), num_segments)
    )


def _replay_segment(
    results: pd.DataFrame, opening_by_team: dict[str, float]
) -> pd.DataFrame:
    """Apply the Elo updates for one segment in match order.

    `Forgetting` is the cumulative decay exponent: a change in the opening rating carries through
    to the closing rating scaled by approximately exp(-Forgetting).
    """
    results = results.sort_values(_MATCH_ORDER)
    team_indices, teams = pd.factorize(
        pd.concat([results["HomeTeam"], results["AwayTeam"]])
    )
    opening_ratings = [opening_by_team.get(team, OPENING_RATING) for team in teams]
    ratings = list(opening_ratings)
    peak_ratings = list(opening_ratings)
    total_decay = [0.0] * len(teams)
    decay_coefficient = K_FACTOR * math.log(10) / RATING_SCALE

    for home, away, score in zip(
        *team_indices.reshape(2, -1).tolist(), results["HomeScore"].tolist()
    ):
        expected_score = 1 / (
            1 + 10 ** ((ratings[away] - ratings[home]) / RATING_SCALE)
        )
        delta = K_FACTOR * (score - expected_score)
        ratings[home] += delta
        ratings[away] -= delta
        improved_team = home if delta > 0 else away
        peak_ratings[improved_team] = max(
            peak_ratings[improved_team], ratings[improved_team]
        )
        match_decay = decay_coefficient * expected_score * (1 - expected_score)
        total_decay[home] += match_decay
        total_decay[away] += match_decay

    return pd.DataFrame(
        {
            **results[["League", SEGMENT]].iloc[0],
            "Team": teams,
            "Played": pd.Series(team_indices).value_counts().sort_index(),
            "Opening": opening_ratings,
            "Rating": ratings,
            "PeakRating": peak_ratings,
            "Forgetting": total_decay,
        }
    )


def _replay_in_segments(results: DataFrame, num_segments: int) -> DataFrame:
    def replay_cogroup(
        segment_pdf: pd.DataFrame, ratings_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return _replay_segment(
            segment_pdf, dict(zip(ratings_pdf["Team"], ratings_pdf["Opening"]))
        )

    # With AQE disabled, the checkpoint preserves its partitioning, so iterations do not reshuffle the matches.
    fixed_partition_conf = {
        "spark.sql.adaptive.enabled": "false",
        SHUFFLE_PARTITIONS_KEY: num_segments,
    }
    results = assign_segments(results, ["League", *_MATCH_ORDER], num_segments)
    with temporary_settings(results.sparkSession, fixed_partition_conf):
        results = checkpoint(
            results.repartition("League", SEGMENT).sortWithinPartitions(
                "League", SEGMENT
            )
        )
        by_segment = results.groupBy("League", SEGMENT)
        replays = _with_jumps(
            by_segment.applyInPandas(
                lambda pdf: _replay_segment(pdf, {}), _REPLAY_SCHEMA
            )
        )
        for iteration in range(1, num_segments + 2):
            opening_ratings = _correct_opening_ratings(replays)
            stale_segments = _due_segments(
                opening_ratings, ahead=num_segments > _PASSES_TO_FORGET
            )
            log.info(
                "After pass %d, %d of %d segments are to be replayed",
                iteration,
                len(stale_segments),
                num_segments,
            )
            if not stale_segments:
                break
            is_stale = col(SEGMENT).isin(stale_segments)
            cogrouped = cogroup_by_keys(
                results.where(is_stale),
                opening_ratings.where(is_stale),
                "League",
                SEGMENT,
            )
            recomputed = cogrouped.applyInPandas(replay_cogroup, _REPLAY_SCHEMA)
            replays = _with_jumps(
                replays.where(~is_stale).drop("Jump").unionByName(recomputed)
            )
        else:
            raise ArithmeticError(
                f"The ratings of {num_segments} segments did not settle in {num_segments + 1} passes."
            )
    return replays.groupBy("League", "Team").agg(
        F.sum("Played").alias("Played"),
        max_by("Rating", SEGMENT).alias("Rating"),
        F.max("PeakRating").alias("PeakRating"),
    )


def _due_segments(opening_ratings: DataFrame, ahead: bool) -> list[int]:
    """Return segments whose opening ratings changed: all of them if `ahead`, otherwise the earliest per league."""
    changed = opening_ratings.where("Correction != 0")
    to_replay = (
        changed
        if ahead
        else changed.groupBy("League").agg(F.min(SEGMENT).alias(SEGMENT))
    )
    return [segment for (segment,) in to_replay.select(SEGMENT).distinct().collect()]


def _with_jumps(replays: DataFrame) -> DataFrame:
    """Add `Jump`, the boundary residual: the team's previous closing rating minus its estimated opening rating."""
    team_window = Window.partitionBy("League", "Team").orderBy(SEGMENT)
    residual = lag("Rating", 1, OPENING_RATING).over(team_window) - col("Opening")
    return materialize(
        replays.withColumn(
            "Jump", when(F.abs(residual) > _SEAM_TOLERANCE, residual).otherwise(0.0)
        )
    )


def _correct_opening_ratings(replays: DataFrame) -> DataFrame:
    """Correct each boundary residual and propagate it to the team's later segments with exponential decay."""
    team_window = Window.partitionBy("League", "Team").orderBy(SEGMENT)
    prior_decay = F.sum("Forgetting").over(team_window) - col("Forgetting")
    # Reset the exponent in each era to avoid overflow. The next iteration recovers any correction this drops.
    era_length = 100
    era_window = Window.partitionBy("League", "Team", "Era").orderBy(SEGMENT)
    correction = F.sum(col("Jump") * col("Recency")).over(era_window) / col("Recency")
    with_eras = replays.withColumns(
        {
            "Era": floor(prior_decay / era_length),
            "Recency": exp(prior_decay % era_length),
        }
    )
    corrected = with_eras.withColumn("Correction", correction)
    return corrected.selectExpr(
        "League", SEGMENT, "Team", "Correction", "Opening + Correction AS Opening"
    )
