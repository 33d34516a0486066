"""Forecast individual matches from each team's match history.

Models are trained on played matches before a cut-off date and forecast those on or after it. Features use
the match's teams, league and date, plus goals and shots from earlier dates. Betting odds are never used.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit

from touchline.functions.scores import AWAY_WIN, DRAW, HOME_WIN, result_by_goals
from touchline.models.classifier import fit_class_probabilities
from touchline.models.features import PRIOR_MEANS, trailing_averages
from touchline.models.moments import Moments
from touchline.operators.matches import (
    appearances,
    filter_not_null,
    get_source_columns,
    played_matches,
)
from touchline.operators.skew import join_lookup
from touchline.schema import AWAY, HOME
from touchline.sources.storage import checkpoint

FORECAST_FROM = date(2021, 8, 1)

# Rolling window sizes, in match days, for team form and league scoring rate.
_TEAM_WINDOW_DAYS = 40
_LEAGUE_WINDOW_DAYS = 200

_FEATURES = (
    *(f"{side}Form{name}" for side in ("Home", "Away") for name in PRIOR_MEANS),
    "LeagueGoalsFor",
)
_PREDICTION_COLUMNS = {
    "HomeGoals": "PredictedHomeGoals",
    "AwayGoals": "PredictedAwayGoals",
}


def _matches_with_form(matches: DataFrame) -> DataFrame:
    columns = ("League", "Date", "Team", *PRIOR_MEANS)
    played = checkpoint(
        played_matches(filter_not_null(matches, "Date"), *get_source_columns(*columns))
    )
    appearances_df = appearances(played, *columns)
    team_form = checkpoint(
        trailing_averages(
            appearances_df, "Team", list(PRIOR_MEANS), _TEAM_WINDOW_DAYS, "Form"
        )
    )
    league_rates = checkpoint(
        trailing_averages(
            appearances_df, "League", ["GoalsFor"], _LEAGUE_WINDOW_DAYS, "League"
        )
    )

    features_df = join_lookup(played, league_rates, ["League", "Date"], "left").fillna(
        {"LeagueGoalsFor": 0.0}
    )
    for prefix, side in (("Home", HOME), ("Away", AWAY)):
        renames = {"Team": side.team} | {
            f"Form{name}": f"{prefix}Form{name}" for name in PRIOR_MEANS
        }
        features_df = features_df.join(
            team_form.withColumnsRenamed(renames), [side.team, "Date"]
        )
    goal_exprs = (f"{HOME.goals} AS HomeGoals", f"{AWAY.goals} AS AwayGoals")
    return checkpoint(
        features_df.selectExpr("MatchID", "Date", *goal_exprs, *_FEATURES)
    )


def _with_predicted_goals(matches: DataFrame, cutoff: date) -> DataFrame:
    features_df = _matches_with_form(matches)
    train_moments = Moments.of(
        features_df.filter(col("Date") < cutoff), [*_FEATURES, *_PREDICTION_COLUMNS]
    )
    predictions = {
        name: coalesce(
            train_moments.regression(_FEATURES, label), lit(PRIOR_MEANS["GoalsFor"])
        )
        for label, name in _PREDICTION_COLUMNS.items()
    }
    return features_df.withColumns(
        {name: greatest(goals, lit(0.0)) for name, goals in predictions.items()}
    )


def forecast_goals(matches: DataFrame, cutoff: date = FORECAST_FROM) -> DataFrame:
    """Return predicted and actual goals for each side, using linear regression on both teams' form."""
    forecasts = _with_predicted_goals(matches, cutoff).filter(col("Date") >= cutoff)
    return forecasts.select(
        "MatchID", *_PREDICTION_COLUMNS.values(), *_PREDICTION_COLUMNS
    )


def forecast_results(matches: DataFrame, cutoff: date = FORECAST_FROM) -> DataFrame:
    """Return home win, draw and away win probabilities, fitted on predicted goals, with the actual Outcome."""
    df = _with_predicted_goals(matches, cutoff).withColumn(
        "Outcome", result_by_goals("HomeGoals", "AwayGoals")
    )
    aliases = {HOME_WIN: "HomeChance", DRAW: "DrawChance", AWAY_WIN: "AwayChance"}
    probabilities = fit_class_probabilities(
        df.filter(col("Date") < cutoff),
        list(_PREDICTION_COLUMNS.values()),
        "Outcome",
        list(aliases),
    )
    forecasts = df.filter(col("Date") >= cutoff)
    return forecasts.select(
        "MatchID",
        *[probabilities[code].alias(name) for code, name in aliases.items()],
        "Outcome",
    )
