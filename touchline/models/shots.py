"""Estimate expected goals from shots, and impute missing shot counts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, when, zeroifnull

from touchline.functions.odds import fair_probability
from touchline.models.features import PRIOR_MEANS
from touchline.models.moments import Moments, product_sums
from touchline.operators.matches import played_appearances
from touchline.operators.skew import join_lookup
from touchline.operators.totals import rollup_aggregates
from touchline.schema import HOME, market_odds_columns
from touchline.sources.storage import checkpoint

TRAIN_IMPUTER_FROM = date(2012, 8, 1)

# Grouping columns for residual correction, in order, each with the pseudo-count that shrinks its correction towards 0.
_RESIDUAL_WINDOWS = {"League": 50, "Team": 30, "Opponent": 60}


def fit_goals_from_shots(matches: DataFrame) -> DataFrame:
    """Return each team's goals per season, with the FittedGoals an average team would score from the same shots.

    Goals are fitted by ordinary least squares on shots on and off target, over all appearances whose two
    shot counts are known and consistent. The per-team aggregates are sufficient statistics for the fit, so
    the matches are scanned only once.
    """
    features = ["OnTarget", "OffTarget"]
    appearances_df = played_appearances(
        matches, "Season", "Team", "GoalsFor", "Shots", "ShotsOnTarget"
    )
    team_stats = checkpoint(
        appearances_df.filter("ShotsOnTarget BETWEEN 0 AND Shots")
        .selectExpr(
            "*", "ShotsOnTarget AS OnTarget", "Shots - ShotsOnTarget AS OffTarget"
        )
        .groupBy("Season", "Team")
        .agg(
            count("*").alias("Observations"),
            F.sum("GoalsFor").alias("Goals"),
            *rollup_aggregates(["Shots", "ShotsOnTarget"]),
            *[avg(name).alias(name) for name in features],
            *product_sums([*features, "GoalsFor"]),
        )
    )
    goals_per_match = Moments.of_groups(team_stats, [*features, "GoalsFor"]).regression(
        features, "GoalsFor", ridge=0.0
    )
    fitted = (col("Observations") * goals_per_match).alias("FittedGoals")
    return team_stats.select(
        "Season", "Team", "Observations", "Goals", "Shots", "ShotsOnTarget", fitted
    )


def impute_shots(
    matches: DataFrame, train_from: date = TRAIN_IMPUTER_FROM
) -> DataFrame:
    """Return recorded, estimated and filled shot counts for both sides of every played match.

    A linear model on the score, venue and betting odds is corrected by the mean residuals of the league, team
    and opponent. Only shots recorded on or after `train_from` are used for training. Earlier ones form a holdout
    set that shows how well the estimates generalise to the older seasons that most need imputation.
    """
    over, under = market_odds_columns("B365", "goals")
    appearances_df = played_appearances(
        matches,
        *(
            "MatchID",
            "Side",
            "Date",
            *_RESIDUAL_WINDOWS,
            "GoalsFor",
            "GoalsAgainst",
            "Shots",
        ),
        *("WinPrice", "LossPrice", over, under),
    )
    centred_win_prob = fair_probability("WinPrice", ["WinPrice", "LossPrice"]) - 0.5
    centred_over_prob = fair_probability(over, [over, under]) - 0.5
    is_home = (col("Side") == HOME.name).cast("int")
    odds_missing = centred_win_prob.isNull().cast("int")
    base_features = {
        "AtHome": is_home,
        "Scored": col("GoalsFor"),
        "Conceded": col("GoalsAgainst"),
    }
    features = {
        **base_features,
        "Favour": zeroifnull(centred_win_prob),
        "Openness": zeroifnull(centred_over_prob),
        # When odds are missing, these interaction terms let venue and score act as proxies for team strength.
        "Unpriced": odds_missing,
        **{
            f"Unpriced{name}": odds_missing * feature
            for name, feature in base_features.items()
        },
    }
    recorded = when(col("Shots") >= 0, col("Shots"))
    labels = {
        "RecordedShots": recorded,
        "Label": when(col("Date") >= train_from, recorded),
    }
    df = checkpoint(
        appearances_df.withColumns(features | labels).select(
            "MatchID", "Side", *_RESIDUAL_WINDOWS, *features, *labels
        )
    )

    baseline = Moments.of(
        df.filter("Label IS NOT NULL"), [*features, "Label"]
    ).regression(list(features), "Label")
    estimates = _apply_residual_corrections(
        df.withColumn("Estimate", coalesce(baseline, lit(PRIOR_MEANS["Shots"])))
    )
    return estimates.selectExpr(
        "MatchID",
        "Side",
        "RecordedShots",
        "greatest(Estimate, 0D) AS EstimatedShots",
        "coalesce(RecordedShots, greatest(Estimate, 0D)) AS FilledShots",
        "RecordedShots IS NULL AS Imputed",
    )


def _apply_residual_corrections(df: DataFrame) -> DataFrame:
    """Adjust each Estimate by the shrunk mean residual of its league, then its team, then its opponent."""
    for group_key, pseudo_count in _RESIDUAL_WINDOWS.items():
        mean_residual = expr(
            f"sum(Label - Estimate) / (count(*) + {pseudo_count}) AS Shift"
        )
        corrections = checkpoint(
            df.filter("Label IS NOT NULL").groupBy(group_key).agg(mean_residual)
        )
        joined = join_lookup(df, corrections, [group_key], "left")
        df = joined.withColumn("Estimate", col("Estimate") + zeroifnull("Shift")).drop(
            "Shift"
        )
    return df
