"""Model tests: holdout accuracy, absence of data leakage, and agreement with NumPy reference implementations."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_rows,
    create_df,
    match,
    run_sql,
    read_input_rows,
    collect_tuples,
)
from touchline.models import queries
from touchline.models.match_forecasts import forecast_goals, forecast_results
from touchline.models.outliers import FEATURE_COLUMNS, score_outliers
from touchline.models.profiles import cluster_playing_styles
from touchline.models.season_forecasts import second_half_forecasts
from touchline.models.shots import fit_goals_from_shots, impute_shots
from touchline.operators.expected_sql import DISTINCT_SIDES, PLAYED_SIDES, START_YEAR
from touchline.schema import GOAL_COLUMNS, ODDS_COLUMNS, STATISTIC_COLUMNS, STATISTICS


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request):
    """Return each dataset directory, including the sample dataset, which is large enough to evaluate accuracy."""
    return request.getfixturevalue(f"{request.param}_dir")


def read_played_sides(data_dir) -> pd.DataFrame:
    return run_sql(data_dir, f"SELECT * FROM {PLAYED_SIDES}").to_pandas(
        date_as_object=False
    )


def reference_team_profiles(data_dir) -> pd.DataFrame:
    avg_exprs = ", ".join(f"avg({name}) AS {name}" for name in STATISTICS)
    has_all_stats = " AND ".join(f"{name} >= 0" for name in STATISTICS)
    sql = f"SELECT Season, Team, {avg_exprs} FROM {DISTINCT_SIDES} WHERE {has_all_stats} GROUP BY ALL HAVING count(*) >= 5"
    profiles = run_sql(data_dir, sql).to_pandas().dropna().set_index(["Season", "Team"])
    return (profiles - profiles.mean()) / profiles.std(ddof=0)


def mean_squared_error(predicted, actual) -> float:
    return np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)


def perturb_columns(rows, columns, predicate):
    """Randomize non-null values of `columns` in matching rows, seeded by MatchID so duplicates stay identical."""

    def perturb_row(row):
        rng = random.Random(row["MatchID"])
        return row | {
            name: rng.randrange(2, 9) for name in columns if row[name] is not None
        }

    return [perturb_row(row) if predicate(row) else row for row in rows]


def test_result_probabilities_outperform_base_rates(spark, data_dir):
    matches = (
        read_played_sides(data_dir)
        .query("Side == 'home'")
        .set_index("MatchID")
        .sort_index()
    )
    outcomes = matches["Taken"].map({3: "H", 1: "D", 0: "A"})
    forecasts = (
        queries.predict_match_result(spark, data_dir)
        .toPandas()
        .set_index("MatchID")
        .sort_index()
    )

    assert (
        forecasts["Outcome"].to_dict()
        == outcomes[matches["Date"] >= "2021-08-01"].to_dict()
    )
    probs = forecasts[["HomeChance", "DrawChance", "AwayChance"]].to_numpy(float)
    assert (probs > 0).all() and np.allclose(probs.sum(axis=1), 1, rtol=0, atol=1e-12)
    if len(forecasts) >= 1_000:
        base_rates = outcomes[matches["Date"] < "2021-08-01"].value_counts(
            normalize=True
        )
        log_loss = -np.log(
            probs[np.arange(len(probs)), forecasts["Outcome"].map("HDA".index)]
        ).mean()
        assert log_loss < 0.99 * -np.log(forecasts["Outcome"].map(base_rates)).mean()


def test_goal_forecasts_outperform_mean_baseline(spark, data_dir):
    matches = (
        read_played_sides(data_dir)
        .query("Side == 'home'")
        .set_index("MatchID")
        .sort_index()
    )
    goals = matches[["GoalsFor", "GoalsAgainst"]]
    forecasts = (
        queries.predict_match_goals(spark, data_dir)
        .toPandas()
        .set_index("MatchID")
        .sort_index()
    )

    actual = goals[matches["Date"] >= "2021-08-01"]
    predicted = forecasts[["PredictedHomeGoals", "PredictedAwayGoals"]]
    assert list(forecasts[["HomeGoals", "AwayGoals"]].itertuples()) == list(
        actual.itertuples()
    )
    assert ((predicted >= 0) & (predicted < math.inf)).all(axis=None)
    if len(forecasts) >= 1_000:
        train_mean = goals[matches["Date"] < "2021-08-01"].mean()
        assert mean_squared_error(predicted, actual) < 0.975 * mean_squared_error(
            train_mean, actual
        )


@pytest.mark.parametrize("forecast", [forecast_goals, forecast_results])
def test_forecast_ignores_odds_and_same_day_or_future_data(spark, messy_dir, forecast):
    cutoff = date(2021, 12, 1)
    rows = read_input_rows(messy_dir)
    perturbed = perturb_columns(
        rows,
        GOAL_COLUMNS + STATISTIC_COLUMNS,
        lambda row: not row["Date"] or row["Date"] >= cutoff,
    )
    perturbed = perturb_columns(perturbed, ODDS_COLUMNS, lambda row: True)
    cutoff_match_ids = [row["MatchID"] for row in rows if row["Date"] == cutoff]

    label_columns = ("HomeGoals", "AwayGoals", "Outcome")
    before, after = (
        forecast(create_df(spark, dataset)).drop(*label_columns)
        for dataset in (rows, perturbed)
    )
    expected = collect_tuples(before.where(before["MatchID"].isin(cutoff_match_ids)))
    assert expected
    assert_rows(
        after.where(after["MatchID"].isin(cutoff_match_ids)), expected, tolerance=1e-6
    )


@pytest.mark.parametrize(
    "history",
    [
        [],
        [match(1, "A", "B", 1, 0)],
        [match(1, "A", "B", 0, 0), match(2, "B", "A", 0, 2)],
    ],
)
def test_forecasts_handle_cold_start(spark, history):
    matches = create_df(
        spark,
        [*history, match(9, "New", "A", 1, 1, Date=date(2022, 1, 1), League=None)],
    )
    ((_, *probs, outcome),) = collect_tuples(forecast_results(matches))
    assert outcome == "D" and min(probs) > 0 and sum(probs) == pytest.approx(1)


def test_second_half_forecasts_outperform_early_rate_and_mean_baselines(
    spark, data_dir
):
    sql = f"""
        SELECT League, Season, Team, avg(Taken) FILTER (Early) AS EarlyRate, avg(Taken) FILTER (NOT Early) AS LateRate
        FROM (SELECT *, Date < make_date(({START_YEAR}) + 1, 1, 1) AS Early FROM {PLAYED_SIDES})
        WHERE League IS NOT NULL GROUP BY ALL HAVING count(*) FILTER (Early) >= 3 AND count(*) FILTER (NOT Early) >= 3
    """
    rates = run_sql(data_dir, sql).to_pandas()
    result = queries.forecast_second_half_points(spark, data_dir)
    assert_rows(
        result.drop("PredictedRate"),
        rates.query("Season >= '2015'").itertuples(index=False),
    )

    forecasts = result.toPandas()
    assert forecasts["PredictedRate"].between(0, 3).all()
    if len(forecasts) >= 500:
        baselines = (
            forecasts["EarlyRate"],
            rates.query("Season < '2015'")["LateRate"].mean(),
        )
        best_baseline_mse = min(
            mean_squared_error(baseline, forecasts["LateRate"])
            for baseline in baselines
        )
        assert (
            mean_squared_error(forecasts["PredictedRate"], forecasts["LateRate"])
            < 0.95 * best_baseline_mse
        )


def test_second_half_forecast_ignores_data_from_january_onward(spark, small_dir):
    rows = read_input_rows(small_dir)
    spring_rows = [
        row
        for row in rows
        if row["Date"] and date(2020, 1, 1) <= row["Date"] < date(2020, 7, 1)
    ]
    for offset, wrong_season in enumerate(["2018-2019", "2013-2014"], start=1):
        rows += [
            row | {"MatchID": row["MatchID"] + offset * 10**12, "Season": wrong_season}
            for row in spring_rows
        ]
    perturbed = perturb_columns(
        rows,
        GOAL_COLUMNS + STATISTIC_COLUMNS,
        lambda row: row["Date"] and row["Date"].year >= 2020,
    )

    before, after = (
        second_half_forecasts(create_df(spark, dataset))
        .where("Season = '2019-2020'")
        .drop("LateRate")
        for dataset in (rows, perturbed)
    )
    assert collect_tuples(before)
    assert_rows(after, collect_tuples(before))


def reference_fitted_goals(sides: pd.DataFrame) -> list[tuple]:
    sides = sides.query("0 <= ShotsOnTarget <= Shots").astype(
        {"Shots": int, "ShotsOnTarget": int}
    )
    design = np.column_stack(
        [
            np.ones(len(sides)),
            sides["ShotsOnTarget"],
            sides["Shots"] - sides["ShotsOnTarget"],
        ]
    )
    sides = sides.assign(
        One=1, Fitted=design @ np.linalg.lstsq(design, sides["GoalsFor"])[0]
    )
    team_seasons = sides.groupby(["Season", "Team"], dropna=False)
    totals = team_seasons[["One", "GoalsFor", "Shots", "ShotsOnTarget", "Fitted"]].sum()
    return list(totals.reset_index().replace({np.nan: None}).itertuples(index=False))


def test_goals_from_shots_matches_ordinary_least_squares(spark, data_dir):
    assert_rows(
        queries.goals_from_shots_model(spark, data_dir),
        reference_fitted_goals(read_played_sides(data_dir)),
    )


@pytest.mark.parametrize("shots_per_target", [1, 2, 3])
def test_goals_from_shots_handles_collinear_features(spark, shots_per_target):
    sides = pd.DataFrame(
        {"Season": "2019-2020", "Team": list("ABCAB"), "GoalsFor": [0, 2, 1, 5, 1]}
    )
    sides["ShotsOnTarget"] = [1, 3, 4, 7, 2]
    sides["Shots"] = sides["ShotsOnTarget"] * shots_per_target
    rows = [
        match(
            match_id,
            team,
            "Z",
            goals,
            0,
            HomeTeamShots=shots,
            HomeTeamShotsOnTarget=on_target,
        )
        for match_id, _, team, goals, on_target, shots in sides.itertuples()
    ]
    assert_rows(
        fit_goals_from_shots(create_df(spark, rows)),
        reference_fitted_goals(sides),
        tolerance=1e-7,
    )


def test_imputed_shots_outperform_mean_baseline_on_holdout_seasons(spark, data_dir):
    sides = read_played_sides(data_dir)
    rows = queries.impute_missing_shots(spark, data_dir).toArrow().to_pandas()
    rows = rows.merge(sides, "outer", ["MatchID", "Side"], validate="1:1")

    assert len(rows) == len(sides)
    assert (
        rows["RecordedShots"]
        .fillna(-1)
        .eq(rows["Shots"].clip(lower=-1).fillna(-1))
        .all()
    )
    assert rows["EstimatedShots"].between(0, math.inf, inclusive="left").all()
    assert (
        rows["FilledShots"]
        .eq(rows["RecordedShots"].fillna(rows["EstimatedShots"]))
        .all()
    )
    assert rows["Imputed"].eq(rows["RecordedShots"].isna()).all()
    holdout = rows.query("not Imputed and Date < '2012-08-01'")
    if len(holdout) >= 1_000:
        train_mean = rows.query("Date >= '2012-08-01'")["RecordedShots"].mean()
        actual = holdout["Shots"]
        assert mean_squared_error(
            holdout["EstimatedShots"], actual
        ) < 0.88 * mean_squared_error(train_mean, actual)


def test_imputation_ignores_holdout_statistics(spark, messy_dir):
    rows = read_input_rows(messy_dir)
    perturbed = perturb_columns(
        rows,
        STATISTIC_COLUMNS,
        lambda row: not row["Date"] or row["Date"] < date(2012, 8, 1),
    )
    columns = ["MatchID", "Side", "EstimatedShots"]
    before, after = (
        impute_shots(create_df(spark, dataset)).select(columns)
        for dataset in (rows, perturbed)
    )
    assert_rows(after, collect_tuples(before))


def test_rate_intervals_approximate_exact_bootstrap(spark, data_dir):
    samples = read_played_sides(data_dir).groupby(["Season", "Team"])["GoalsFor"]
    samples = {key: goals.to_numpy() for key, goals in samples if len(goals) >= 5}
    intervals = collect_tuples(queries.goal_rate_intervals(spark, data_dir))
    assert sorted(row[:2] for row in intervals) == sorted(samples)

    for season, team, count, mean, low, high in intervals:
        goals = samples[season, team]
        assert (count, mean) == (len(goals), pytest.approx(goals.mean()))
        assert goals.min() <= low <= high <= goals.max()
        pmf = np.ones(1)
        for _ in goals:
            pmf = np.convolve(pmf, np.bincount(goals - goals.min()) / count)
        exact_bounds = (
            goals.min() + np.searchsorted(pmf.cumsum(), [0.025, 0.975]) / count
        )
        assert (
            np.abs(exact_bounds - [low, high]).max()
            <= 0.5 * goals.std() / math.sqrt(count) + 1 / count
        )


def test_similar_seasons_are_nearest_neighbours_from_other_teams(spark, data_dir):
    profiles = reference_team_profiles(data_dir)
    vectors = profiles.to_numpy()
    teams = profiles.index.get_level_values("Team")
    expected = []
    for key, vector in zip(profiles.index, vectors):
        distances = np.sort(np.linalg.norm(vectors[teams != key[1]] - vector, axis=1))
        expected += [
            (*key, rank, distance)
            for rank, distance in enumerate(distances[:5].tolist(), start=1)
        ]

    result = queries.similar_team_seasons(spark, data_dir)
    assert_rows(result.select("Season", "Team", "Place", "Distance"), expected)
    by_key = dict(zip(profiles.index, vectors))
    for season, team, _, *neighbour, distance in collect_tuples(result):
        assert neighbour[1] != team and math.isclose(
            math.dist(by_key[season, team], by_key[tuple(neighbour)]), distance
        )


def find_lowest_cost(vectors: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(30):
        centroids = rng.choice(vectors, 4, replace=False)
        for _ in range(30):
            squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [vectors[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("folder", ["small_dir", "sample_dir", "messy_dir"])
def test_style_cluster_quality_is_close_to_reference_kmeans(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    profiles = reference_team_profiles(data_dir)
    styles = (
        queries.team_style_clusters(spark, data_dir)
        .toPandas()
        .set_index(["Season", "Team"])
    )
    assert sorted(styles.index) == sorted(profiles.index) and set(styles["Style"]) == {
        0,
        1,
        2,
        3,
    }

    vectors = profiles.loc[styles.index].to_numpy()
    labels = styles["Style"].to_numpy()
    centroids = np.array(
        [vectors[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert np.allclose(styles["Distance"], distances[np.arange(len(labels)), labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (styles["Distance"] ** 2).sum() <= 1.25 * find_lowest_cost(vectors)


@pytest.mark.parametrize("shots", [[], [3], [3, 3, 9], [3] * 40 + [4, 5, 900]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, shots):
    default_stats = dict.fromkeys(STATISTIC_COLUMNS, 1)
    rows = [
        match(
            5 * team + game,
            f"Team {team}",
            None,
            **default_stats | {"HomeTeamShots": count},
        )
        for team, count in enumerate(shots)
        for game in range(5)
    ]
    shots_by_style = defaultdict(set)
    for _, team, _, style, distance in collect_tuples(
        cluster_playing_styles(create_df(spark, rows))
    ):
        assert distance == pytest.approx(0, abs=1e-9)
        shots_by_style[style].add(shots[int(team.split()[1])])
    assert sorted(map(list, shots_by_style.values())) == [
        [count] for count in sorted(set(shots))
    ]


def reference_mahalanobis_scores(rows: list[dict]) -> list[tuple]:
    features = {row["MatchID"]: [row[name] for name in FEATURE_COLUMNS] for row in rows}
    features = {
        match_id: values
        for match_id, values in features.items()
        if None not in values and min(values) >= 0
    }
    if not features:
        return []
    centred = np.array(list(features.values())) - np.mean(
        list(features.values()), axis=0
    )
    scores = (
        centred
        @ np.linalg.pinv(centred.T @ centred / len(centred), rtol=1e-10)
        * centred
    ).sum(axis=1)
    return [
        (match_id, score, score > 36.12)
        for match_id, score in zip(features, scores.tolist())
    ]


def test_outlier_score_matches_squared_mahalanobis_distance(spark, data_dir):
    assert_rows(
        queries.unusual_match_detection(spark, data_dir),
        reference_mahalanobis_scores(read_input_rows(data_dir)),
    )


@pytest.mark.parametrize("count", [1, 12, 300])
def test_outlier_score_handles_singular_covariance(spark, messy_dir, count):
    rows = read_input_rows(messy_dir)[:count]
    rows = [
        row | {"HomeTeamRedCards": 7, "AwayTeamFouls": row["HomeTeamFouls"]}
        for row in rows
    ]
    assert_rows(
        score_outliers(create_df(spark, rows)), reference_mahalanobis_scores(rows)
    )
