"""Team season feature vectors, used for playing style clustering and nearest-neighbour search."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, lit

from touchline.operators.matches import distinct_appearances, filter_not_null
from touchline.operators.neighbours import CELL_POINTS, find_nearest_neighbours
from touchline.schema import STATISTICS
from touchline.sources.storage import checkpoint

MIN_APPEARANCES = 5
NUM_STYLES = 4
NUM_SIMILAR_SEASONS = 5

# k-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def build_team_profiles(matches: DataFrame) -> DataFrame:
    """Compute each team season's per-match means of the six statistics, standardised across all team seasons.

    Only appearances with all six statistics are used, and a team season needs at least `MIN_APPEARANCES` of them.
    """
    appearances_df = filter_not_null(
        distinct_appearances(matches, "Season", "Team", *STATISTICS), "Season", "Team"
    )
    means = checkpoint(
        appearances_df.filter(" AND ".join(f"{name} >= 0" for name in STATISTICS))
        .groupBy("Season", "Team")
        .agg(
            count("*").alias("Appearances"),
            *[avg(name).alias(name) for name in STATISTICS],
        )
        .filter(col("Appearances") >= MIN_APPEARANCES)
    )
    scaling_stats = means.selectExpr(
        *[f"(avg({name}), stddev_pop({name}))" for name in STATISTICS]
    ).first()
    standardised = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(STATISTICS, scaling_stats)
    }
    return means.withColumns(standardised)


def find_similar_seasons(
    matches: DataFrame, k: int = NUM_SIMILAR_SEASONS, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Find each team season's `k` nearest neighbours among other teams' seasons, in any league or year."""
    pairs = find_nearest_neighbours(
        build_team_profiles(matches),
        ["Season", "Team"],
        STATISTICS,
        k,
        "Team",
        cell_points,
    )
    return pairs.selectExpr(
        "Point.*",
        "Place",
        "Neighbour.Season AS SimilarSeason",
        "Neighbour.Team AS SimilarTeam",
        "Distance",
    )


def cluster_playing_styles(
    matches: DataFrame, num_styles: int = NUM_STYLES
) -> DataFrame:
    """Cluster the profiles with k-means and return each team season's Style and Distance from its centroid."""
    profiles = build_team_profiles(matches)
    clustered = _with_cluster(profiles, num_styles)
    centroids = clustered.groupBy("Style").agg(
        *[avg(name).alias(f"Mean{name}") for name in STATISTICS]
    )
    squared_distance = " + ".join(
        f"power({name} - Mean{name}, 2)" for name in STATISTICS
    )
    # Safe to broadcast: there is only one centroid per style.
    with_centroids = clustered.join(broadcast(centroids), "Style")
    return with_centroids.selectExpr(
        "Season",
        "Team",
        "Appearances",
        "Style",
        f"sqrt({squared_distance}) AS Distance",
    )


def _with_cluster(profiles: DataFrame, num_clusters: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("Style", lit(0))
    assembled = VectorAssembler(
        inputCols=list(STATISTICS), outputCol="features"
    ).transform(profiles)
    # The row solver handles fewer distinct points than clusters; each initialisation step finds at least one more.
    k_means = KMeans(
        k=num_clusters,
        initSteps=num_clusters - 1,
        tol=1e-2,
        solver="row",
        predictionCol="Style",
    )
    models = [k_means.setSeed(seed).fit(assembled) for seed in _SEEDS]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(assembled)
        .drop("features")
    )
