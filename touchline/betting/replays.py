"""Monte Carlo simulation of league seasons from bookmaker odds, to measure the effect of luck on final positions.

A team's simulated points are far larger than its match rows, so each season runs in one task to avoid shuffling them.
Only oversized seasons are partitioned by team. Random draws are seeded by match ID, so both teams get the same results
in any partition, and no task needs a whole oversized season or all of a team's matches.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, count, lit, pmod, xxhash64

from touchline.functions.odds import fair_probability, pick_wins, are_valid_prices
from touchline.functions.scores import POINTS_FOR_DRAW, POINTS_FOR_WIN
from touchline.operators.groups import (
    GroupSizes,
    cogroup_by_keys,
    register_module_by_value,
)
from touchline.operators.matches import (
    appearances,
    filter_not_null,
    is_played,
    played_matches,
)
from touchline.operators.sizing import repartition_if_needed, partitions_for_row_count
from touchline.operators.skew import join_lookup
from touchline.schema import AWAY, GOAL_COLUMNS, HOME, market_odds_columns, odds_column
from touchline.sources.storage import materialize

register_module_by_value(__name__)

# Gives a standard error of sqrt(p * (1 - p)) / 32 for a probability p.
NUM_SIMULATIONS = 1024
# Maximum matches in a season simulated by a single task, which holds 4 bytes per team per simulation.
MAX_SEASON_ROWS = 10_000

_SEASON_KEYS = ["League", "Season"]
_TEAM_KEYS = [*_SEASON_KEYS, "Team"]
_BUCKET_KEYS = [*_SEASON_KEYS, "Lane"]
_TEAM_COLUMNS = [HOME.team, AWAY.team]
_COUNTS_SCHEMA = "League string, Season string, Team string, Played long, Replayed long"
_PROBABILITIES_SCHEMA = f"{_COUNTS_SCHEMA}, FirstChance double, LastChance double"
_EXTREMA_FUNCTIONS = {"First": np.max, "Last": np.min}
_MATCH_BATCH_SIZE = 128
_RUNS_PER_LANE = 4096


def simulate_finish_probabilities(
    matches: DataFrame,
    num_simulations: int = NUM_SIMULATIONS,
    season_rows: int = MAX_SEASON_ROWS,
) -> DataFrame:
    """Estimate each team's probabilities of finishing its league season with the most and the fewest points.

    Played matches with valid odds are sampled from their implied probabilities; the rest keep their actual result.
    Tied teams share the position equally. The output is deterministic and independent of `season_rows`.
    """
    played = filter_not_null(matches, *_SEASON_KEYS).where(is_played())
    sizes = GroupSizes.measure(played, _SEASON_KEYS, season_rows)
    tasks = partitions_for_row_count(matches.sparkSession, sizes.total_rows)
    seasons = repartition_if_needed(
        _compute_win_probabilities(sizes.fitting(played)), tasks, *_SEASON_KEYS
    ).groupBy(*_SEASON_KEYS)
    probabilities = seasons.applyInPandas(
        lambda season: _simulate_season(season, num_simulations), _PROBABILITIES_SCHEMA
    )
    if not sizes.oversized_rows:
        return probabilities
    appearance_tasks = partitions_for_row_count(
        matches.sparkSession, 2 * sizes.oversized_rows
    )
    return probabilities.unionByName(
        _simulate_by_team(
            _compute_win_probabilities(sizes.oversized(played)),
            num_simulations,
            appearance_tasks,
        )
    )


def _compute_win_probabilities(matches: DataFrame) -> DataFrame:
    """Return home and away win probabilities for each played match. They are 0 or 1 unless the match is `Priced`."""
    market = market_odds_columns("B365", "result")
    probabilities = [
        coalesce(
            fair_probability(odds_column("B365", pick), market),
            pick_wins(pick).cast("double"),
        ).alias(name)
        for name, pick in (("HomeWin", "home"), ("AwayWin", "away"))
    ]
    has_valid_odds = coalesce(are_valid_prices(*market), lit(False)).alias("Priced")
    played = played_matches(
        matches, *_SEASON_KEYS, *_TEAM_COLUMNS, *GOAL_COLUMNS, *market
    )
    return played.select(
        *_SEASON_KEYS, *_TEAM_COLUMNS, "MatchID", has_valid_odds, *probabilities
    )


def _simulate_by_team(
    matches: DataFrame, num_simulations: int, tasks: int | None
) -> DataFrame:
    """Simulate seasons of any size by hashing teams into buckets (`Lane`) and merging only the bucket extrema."""
    team_rows = appearances(
        matches, *_TEAM_KEYS, "Side", "MatchID", "Priced", "HomeWin", "AwayWin"
    )
    team_rows = team_rows.withColumn("AtHome", col("Side") == HOME.name).drop("Side")

    def simulate_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_simulate_partial_points(batch, num_simulations) for batch in batches)

    # Range partitioning colocates a typical team's rows and spreads a skewed team's rows across tasks.
    sorted_rows = team_rows.repartitionByRange(
        *([tasks] if tasks else []), *_TEAM_KEYS, "MatchID"
    ).sortWithinPartitions(*_TEAM_KEYS)
    partials = materialize(
        sorted_rows.mapInPandas(simulate_partition, f"{_COUNTS_SCHEMA}, Points binary")
    )
    bucket_counts = partials.groupBy(*_SEASON_KEYS).agg(
        ceil(count("*") / _RUNS_PER_LANE).alias("Lanes")
    )
    partials = join_lookup(partials, bucket_counts, _SEASON_KEYS).withColumn(
        "Lane", pmod(xxhash64("Team"), "Lanes")
    )

    extrema_schema = "League string, Season string, Lane long"
    extrema_schema += "".join(
        f", {position}Points array<int>, {position}Teams array<long>"
        for position in _EXTREMA_FUNCTIONS
    )
    extrema = partials.groupBy(*_BUCKET_KEYS).applyInPandas(
        _compute_bucket_extrema, extrema_schema
    )
    extrema = extrema.groupBy(*_SEASON_KEYS).applyInPandas(
        _merge_season_extrema, extrema_schema
    )
    return cogroup_by_keys(partials, extrema, *_BUCKET_KEYS).applyInPandas(
        _compute_bucket_probabilities, _PROBABILITIES_SCHEMA
    )


def _simulate_match_points(
    matches: pd.DataFrame, num_simulations: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each match's home and away points as arrays with one value per simulation."""
    match_ids, has_valid_odds, home_win_prob, away_win_prob = (
        matches[name].to_numpy() for name in ("MatchID", "Priced", "HomeWin", "AwayWin")
    )
    for start in range(0, len(match_ids), _MATCH_BATCH_SIZE):
        batch = slice(start, start + _MATCH_BATCH_SIZE)
        samples = np.zeros((len(match_ids[batch]), num_simulations))
        for offset in np.flatnonzero(has_valid_odds[batch]).tolist():
            np.random.default_rng(int(match_ids[start + offset]) % 2**64).random(
                out=samples[offset]
            )
        # Low samples are home wins and high samples are away wins.
        home_won = samples < home_win_prob[batch, None]
        away_won = samples >= 1 - away_win_prob[batch, None]
        draw_points = ~(home_won | away_won) * np.int8(POINTS_FOR_DRAW)
        yield from zip(
            home_won * np.int8(POINTS_FOR_WIN) + draw_points,
            away_won * np.int8(POINTS_FOR_WIN) + draw_points,
        )


def _simulate_season(matches: pd.DataFrame, num_simulations: int) -> pd.DataFrame:
    team_names, team_indices = np.unique(
        np.concatenate([matches[column].to_numpy() for column in _TEAM_COLUMNS]),
        return_inverse=True,
    )
    points = np.zeros((len(team_names), num_simulations), np.int32)
    for home_idx, away_idx, (home_points, away_points) in zip(
        *team_indices.reshape(2, -1).tolist(),
        _simulate_match_points(matches, num_simulations),
    ):
        points[home_idx] += home_points
        points[away_idx] += away_points
    simulated_counts = np.bincount(
        team_indices[np.tile(matches["Priced"].to_numpy(), 2)],
        minlength=len(team_names),
    )
    counts = {
        "Team": team_names,
        "Played": np.bincount(team_indices),
        "Replayed": simulated_counts,
    }
    return pd.DataFrame(
        {key: matches[key].iat[0] for key in _SEASON_KEYS}
        | counts
        | _compute_finish_probabilities(points, _compute_extrema(points))
    )


def _compute_extrema(points: np.ndarray) -> dict[str, np.ndarray]:
    """Return the maximum and minimum points per simulation, and the number of teams tied at each."""
    extreme_points = {
        position: reduce_fn(points, axis=0)
        for position, reduce_fn in _EXTREMA_FUNCTIONS.items()
    }
    tie_counts = {
        f"{position}Teams": (points == extremum).sum(axis=0)
        for position, extremum in extreme_points.items()
    }
    return {
        f"{position}Points": extremum for position, extremum in extreme_points.items()
    } | tie_counts


def _compute_finish_probabilities(
    points: np.ndarray, extrema: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Return each team's mean share of first and last place, given the season-wide `extrema`."""
    probabilities = {}
    for position in _EXTREMA_FUNCTIONS:
        team_indices, simulation_indices = np.nonzero(
            points == extrema[f"{position}Points"]
        )
        probabilities[f"{position}Chance"] = (
            np.bincount(
                team_indices,
                1 / extrema[f"{position}Teams"][simulation_indices],
                len(points),
            )
            / points.shape[1]
        )
    return probabilities


def _simulate_partial_points(
    team_rows: pd.DataFrame, num_simulations: int
) -> pd.DataFrame:
    """Sum simulated points over each team's consecutive rows and serialize them in the smallest dtype that fits."""
    keys = team_rows[_TEAM_KEYS].to_numpy()
    is_group_start = np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]
    group_starts = np.flatnonzero(is_group_start)
    points = np.zeros((len(group_starts), num_simulations), np.int32)
    for group_idx, is_home, (home_points, away_points) in zip(
        np.cumsum(is_group_start) - 1,
        team_rows["AtHome"],
        _simulate_match_points(team_rows, num_simulations),
    ):
        points[group_idx] += home_points if is_home else away_points
    match_counts = np.diff(group_starts, append=len(team_rows))
    return team_rows.iloc[group_starts][_TEAM_KEYS].assign(
        Played=match_counts,
        Replayed=np.add.reduceat(team_rows["Priced"].to_numpy(np.int64), group_starts),
        Points=[
            group_points.astype(_get_points_dtype(match_count)).tobytes()
            for group_points, match_count in zip(points, match_counts)
        ],
    )


def _get_points_dtype(match_count: int) -> np.dtype:
    return np.min_scalar_type(POINTS_FOR_WIN * match_count)


def _merge_partial_points(partials: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """Merge a bucket's partial aggregates into each team's match counts and points per simulation."""
    _, first_indices, team_indices = np.unique(
        partials["Team"].to_numpy(), return_index=True, return_inverse=True
    )
    decoded_points = [
        np.frombuffer(buffer, _get_points_dtype(match_count))
        for buffer, match_count in zip(partials["Points"], partials["Played"])
    ]
    points = np.zeros((len(first_indices), len(decoded_points[0])), np.int32)
    for team_idx, partial_points in zip(team_indices, decoded_points):
        points[team_idx] += partial_points
    counts = {
        name: np.bincount(team_indices, partials[name]).astype(np.int64)
        for name in ("Played", "Replayed")
    }
    return partials.iloc[first_indices][_TEAM_KEYS].assign(**counts), points


def _compute_bucket_extrema(partials: pd.DataFrame) -> pd.DataFrame:
    _, points = _merge_partial_points(partials)
    return partials.iloc[:1][_BUCKET_KEYS].assign(
        **{name: [values] for name, values in _compute_extrema(points).items()}
    )


def _merge_season_extrema(bucket_extrema: pd.DataFrame) -> pd.DataFrame:
    """Replace each bucket's extrema with the season-wide extrema."""
    season_extrema = {}
    for position, reduce_fn in _EXTREMA_FUNCTIONS.items():
        points, tie_counts = (
            np.stack(bucket_extrema[f"{position}{suffix}"].tolist())
            for suffix in ("Points", "Teams")
        )
        extremum = reduce_fn(points, axis=0)
        season_extrema |= {
            f"{position}Points": extremum,
            f"{position}Teams": (tie_counts * (points == extremum)).sum(axis=0),
        }
    return bucket_extrema.assign(
        **{
            name: [values] * len(bucket_extrema)
            for name, values in season_extrema.items()
        }
    )


def _compute_bucket_probabilities(
    partials: pd.DataFrame, extrema: pd.DataFrame
) -> pd.DataFrame:
    teams, points = _merge_partial_points(partials)
    return teams.assign(
        **_compute_finish_probabilities(points, extrema.iloc[0].to_dict())
    )
