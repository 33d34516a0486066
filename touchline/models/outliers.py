"""Multivariate outlier detection on match goals and statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from touchline.models.moments import Moments, linear_combination
from touchline.operators.matches import distinct_matches
from touchline.schema import GOAL_COLUMNS, STATISTIC_COLUMNS
from touchline.sources.storage import checkpoint

FEATURE_COLUMNS = (*GOAL_COLUMNS, *STATISTIC_COLUMNS)

# Chi-squared critical value for 14 degrees of freedom at p = 0.001.
OUTLIER_THRESHOLD = 36.12


def score_outliers(matches: DataFrame) -> DataFrame:
    """Score each match with complete statistics by its squared Mahalanobis distance from the mean of such matches.

    Means and covariances come from a single aggregation, so scoring is plain row-wise arithmetic.
    Zero-variance components are ignored.
    """
    complete = matches.filter(" AND ".join(f"{name} >= 0" for name in FEATURE_COLUMNS))
    # No nulls remain, but making the columns non-nullable keeps the generated code small enough for the JVM to compile.
    feature_exprs = [
        f"coalesce(double({name}), 0D) AS {name}" for name in FEATURE_COLUMNS
    ]
    features_df = checkpoint(
        distinct_matches(complete, *FEATURE_COLUMNS).selectExpr(
            "MatchID", *feature_exprs
        )
    )
    moments = Moments.of(features_df, FEATURE_COLUMNS)
    score = lit(0.0)
    for component in moments.whitening(FEATURE_COLUMNS):
        score += (
            linear_combination(FEATURE_COLUMNS, component, -component @ moments.mean)
            ** 2
        )
    scores = features_df.select("MatchID", score.alias("OddnessScore"))
    return scores.withColumn("Unusual", col("OddnessScore") > OUTLIER_THRESHOLD)
