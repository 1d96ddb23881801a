"""Test model outputs against brute-force references, synthetic patterns and held-out data."""

from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from parwatch import schemas
from parwatch.config import DAY, HOUR
from parwatch.learning import (
    anomaly_scores,
    dynamics,
    early_warning,
    factor,
    forecast,
    peers,
    regimes,
    risk_tiers,
)
from parwatch.sources.inputs import read_table
from tests.compare import assert_same_rows
from tests.rows import (
    INCOMPLETE_READINGS,
    T0,
    make_address,
    make_hourly_readings,
    prices,
    responses,
    encode_round_data,
    table,
    collect_sorted_tuples,
)

HOURS = 96


@pytest.fixture(scope="module")
def market():
    """Generate readings for clustered, duplicate, chained and sparse series, plus two that cannot be profiled."""
    rng = np.random.default_rng(8)
    patterns = rng.normal(0, 1e-3, (20, HOURS))
    series = {
        f"F{n}": patterns[n % 15] + rng.normal(0, 1.5e-4, HOURS) for n in range(75)
    }
    series |= {f"COPY{n}": patterns[15] for n in range(60)}
    series |= {
        f"CHAIN{n}": np.cos(n / 5) * patterns[16] + np.sin(n / 5) * patterns[17]
        for n in range(12)
    }
    series |= {
        f"é{n}": np.where(rng.random(HOURS) < 0.2, None, rng.normal(0, 1e-3, HOURS))
        for n in range(30)
    }
    series |= {"FLAT": [1e-4] * HOURS, "SHORT": patterns[0][:47]}
    return [
        row
        for token, deviations in series.items()
        for row in make_hourly_readings(token, deviations)
    ]


@pytest.fixture(scope="module")
def profiles(market):
    closes = (
        pd.DataFrame(market, columns=["token", "second", "price"]).pivot(
            index="token", columns="second"
        )
        - 1
    )
    closes = closes[(closes.count(axis=1) >= 48) & (closes.nunique(axis=1) > 1)]
    centred = closes.sub(closes.mean(axis=1), axis=0).fillna(0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


@pytest.mark.parametrize("leaf_size", [peers.LEAF_TOKENS, 32])
def test_peers_approximate_exact_nearest_neighbours(spark, market, profiles, leaf_size):
    similarity = profiles @ profiles.T
    rows = collect_sorted_tuples(
        peers.token_peers(
            prices(spark, market + INCOMPLETE_READINGS), leaf_size=leaf_size
        )
    )
    assert [row[:2] for row in rows] == sorted(product(profiles.index, (1, 2, 3)))
    assert len({(token, peer) for token, _, peer, _ in rows if token != peer}) == len(
        rows
    )
    within_tolerance_count = 0
    for token, position, peer, actual_similarity in rows:
        assert actual_similarity == pytest.approx(similarity.at[token, peer], abs=1e-9)
        within_tolerance_count += (
            actual_similarity
            >= similarity[token].drop(token).nlargest(position).iloc[-1] - 0.05
        )
    assert within_tolerance_count >= 0.9 * len(rows)


@pytest.mark.parametrize("leaf_size", [peers.LEAF_TOKENS, 32])
def test_peer_groups_are_connected_and_contain_highly_similar_pairs(
    spark, market, profiles, leaf_size
):
    similarity = profiles @ profiles.T
    groups_pdf = (
        peers.token_peer_groups(prices(spark, market + INCOMPLETE_READINGS), leaf_size)
        .toPandas()
        .set_index("token")
    )
    assert sorted(groups_pdf.index) == sorted(profiles.index)
    for group_token, members in groups_pdf.groupby("group_token"):
        assert group_token == min(members.index)
        assert set(members["group_size"]) == {len(members)}
        adjacency = similarity.loc[members.index, members.index].to_numpy() >= 0.9
        assert np.linalg.matrix_power(adjacency, len(members)).all()
    groups = groups_pdf["group_token"]
    same_group = [
        groups[a] == groups[b]
        for a, b in combinations(profiles.index, 2)
        if similarity.at[a, b] >= 0.95
    ]
    assert np.mean(same_group) >= 0.99
    assert groups["CHAIN11"] == "CHAIN0"


def test_peer_search_and_grouping_meet_accuracy_bounds_on_large_noisy_input(spark):
    rng, token_count = np.random.default_rng(21), 5000
    closes = rng.normal(0, 1e-3, (token_count, HOURS))
    closes[:400] = closes[:100].repeat(4, axis=0) + rng.normal(0, 2e-4, (400, HOURS))
    tokens, hours = np.indices(closes.shape).reshape(2, -1)
    columns = {
        "token": tokens.astype(str),
        "timestamp": T0 + hours * HOUR,
        "price": 1 + closes.ravel(),
    }
    history_df = spark.createDataFrame(pa.table(columns))
    centred = closes - closes.mean(axis=1, keepdims=True)
    unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    similarity = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarity, -1)

    peers_pdf = (
        peers.token_peers(history_df)
        .toPandas()
        .astype({"token": int, "peer_token": int})
    )
    assert len(peers_pdf) == 3 * token_count
    assert peers_pdf.similarity.to_numpy() == pytest.approx(
        similarity[peers_pdf.token, peers_pdf.peer_token], abs=1e-9
    )
    assert (
        np.mean(
            peers_pdf.similarity
            >= np.sort(similarity)[peers_pdf.token, -peers_pdf.position] - 0.05
        )
        >= 0.9
    )

    groups = (
        peers.token_peer_groups(history_df)
        .toPandas()
        .astype({"token": int})
        .sort_values("token")
        .group_token
    )
    left_indices, right_indices = np.nonzero(similarity >= 0.95)
    assert (
        np.mean(groups.to_numpy()[left_indices] == groups.to_numpy()[right_indices])
        >= 0.99
    )
    assert groups.nunique() >= token_count - 300


@pytest.mark.parametrize("count", [0, 1])
def test_peer_search_and_grouping_handle_fewer_than_two_tokens(spark, count):
    history_df = prices(
        spark,
        make_hourly_readings("ONLY", [0, 1e-3] * 24) * count + INCOMPLETE_READINGS,
    )
    assert peers.token_peers(history_df).isEmpty()
    assert (
        collect_sorted_tuples(
            peers.token_peer_groups(history_df), "token", "group_size"
        )
        == [("ONLY", 1)] * count
    )


def test_fits_raise_on_non_convergence(spark, market, monkeypatch):
    monkeypatch.setattr(regimes, "_MAX_PASSES", 1)
    monkeypatch.setattr(risk_tiers, "_MAX_STEPS", 1)
    monkeypatch.setattr(risk_tiers, "_MAX_STARTS", 1)
    for fit in (regimes.volatility_regimes, risk_tiers.token_risk_clusters):
        with pytest.raises(ArithmeticError):
            fit(prices(spark, market))


@pytest.mark.parametrize("basis_cells", [factor.MAX_BASIS_CELLS, 40 * HOURS])
def test_common_factor_is_the_first_singular_vector(
    spark, market, profiles, basis_cells
):
    component = np.linalg.svd(profiles.to_numpy()).Vh[0]
    component *= np.sign((profiles @ component).sum())
    fitted = factor.fit_common_factor(
        prices(spark, market + INCOMPLETE_READINGS), basis_cells
    )
    assert dict(
        collect_sorted_tuples(fitted.loadings, "token", "loading")
    ) == pytest.approx((profiles @ component).to_dict(), abs=1e-6)
    assert fitted.loadings.first().explained_share == pytest.approx(
        ((profiles @ component) ** 2).mean()
    )
    assert [
        value for _, value in collect_sorted_tuples(fitted.series)
    ] == pytest.approx(component, abs=1e-6)


def brute_force_split(closes):
    def mean_deviation(segment):
        return sum(price - 1 for _, _, price in segment) / len(segment)

    shifts = {
        split: mean_deviation(closes[:split]) - mean_deviation(closes[split:])
        for split in range(12, len(closes) - 11)
    }
    gains = {
        split: split * (len(closes) - split) * shift**2
        for split, shift in shifts.items()
    }
    best_split = next(
        (
            split
            for split, gain in gains.items()
            if gain >= max(gains.values()) * (1 - 1e-9)
        ),
        None,
    )
    if best_split and round(abs(shifts[best_split]), 9) > 0.001:
        return brute_force_split(closes[:best_split]) + brute_force_split(
            closes[best_split:]
        )
    first_hour, last_hour = (
        timestamp // HOUR * HOUR for _, timestamp, _ in (closes[0], closes[-1])
    )
    return [
        (
            closes[0][0],
            first_hour,
            last_hour,
            len(closes),
            pytest.approx(mean_deviation(closes), abs=1e-12),
        )
    ]


def test_change_points_match_brute_force(spark):
    rng = np.random.default_rng(9)
    series = {
        f"S{n}": np.repeat(rng.normal(0, 2e-3, 5), rng.integers(5, 40, 5))
        for n in range(10)
    }
    series = {
        token: levels + rng.normal(0, 3e-4, len(levels))
        for token, levels in series.items()
    }
    series |= {
        "ONE": [0.2],
        "EXACT": [0] * 12 + [0.001] * 12,
        "TIED": [0] * 12 + [0.01] * 12 + [None] * 30 + [0] * 12,
        "WILD": [0] * 30 + [99] + [0] * 30,
    }
    histories = [make_hourly_readings(token, series[token]) for token in sorted(series)]
    rows = [row for history in histories for row in history]
    segments_df = dynamics.deviation_change_points(
        prices(spark, rows * 2 + INCOMPLETE_READINGS)
    )
    assert collect_sorted_tuples(segments_df) == [
        segment for history in histories for segment in brute_force_split(history)
    ]


def test_risk_tiers_are_converged_clusters_ordered_by_risk(spark):
    rng = np.random.default_rng(10)
    probs = rng.dirichlet((1, 0.3, 0.2), 120)
    rows = [
        (f"T{n}", None, float(price))
        for n in range(120)
        for price in rng.choice((1, 1.003, 0.9), 40, p=probs[n])
    ]
    tiers_pdf = risk_tiers.token_risk_clusters(
        prices(spark, rows + INCOMPLETE_READINGS)
    ).toPandas()
    assert len(tiers_pdf) == 121
    points = tiers_pdf[["warning_share", "critical_share"]].to_numpy()
    tier_means = tiers_pdf.drop(columns="token").groupby("tier").mean()
    centroids = tier_means[["centre_warning", "centre_critical"]].to_numpy()
    assert list(tier_means.index) == [1, 2, 3, 4]
    assert tier_means["centre_critical"].is_monotonic_increasing
    assert centroids == pytest.approx(
        tier_means[["warning_share", "critical_share"]].to_numpy(), abs=1e-3
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1) + 1) == list(tiers_pdf["tier"])
    assert (distances.min(axis=1) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_tier_count_does_not_exceed_distinct_points(spark):
    tiers_df = risk_tiers.token_risk_clusters(
        prices(spark, [("A", T0, 1.0), ("B", T0, 1.0), ("C", T0, 2.0)])
    )
    assert collect_sorted_tuples(tiers_df, "token", "tier", "centre_critical") == [
        ("A", 1, 0.0),
        ("B", 1, 0.0),
        ("C", 2, 1.0),
    ]


def test_forecast_beats_both_baselines_on_held_out_days(spark, large_dir):
    fitted = forecast.deviation_forecast(read_table(spark, large_dir, "prices"))
    holdout_pdf = fitted.rows.dropna().toArrow().to_pandas()
    predictions = holdout_pdf["forecast"], 0, holdout_pdf["deviation"]
    losses = [
        ((pred - holdout_pdf["next_deviation"]).abs().clip(upper=0.005) ** 2).mean()
        for pred in predictions
    ]
    assert [fitted.loss, fitted.zero_loss, fitted.no_change_loss] == pytest.approx(
        losses, rel=1e-9, abs=0
    )
    assert len(holdout_pdf) >= 20_000
    assert fitted.loss < min(fitted.zero_loss, 0.97 * fitted.no_change_loss)


def test_early_warning_meets_minimum_auc_on_held_out_data(spark, large_dir):
    fitted = early_warning.depeg_early_warning(read_table(spark, large_dir, "prices"))
    holdout_pdf = fitted.rows.toArrow().to_pandas()
    positive_ranks = holdout_pdf["risk"].rank()[holdout_pdf["went_critical"]]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(holdout_pdf) - len(positive_ranks)
    )
    assert holdout_pdf["risk"].between(0, 1).all()
    assert auc >= 0.62
    assert (fitted.area_under_roc, fitted.critical_share) == pytest.approx(
        (auc, len(positive_ranks) / len(holdout_pdf)), abs=0.005
    )


def test_early_warning_labels_use_six_hour_horizon(spark):
    rows = make_hourly_readings("A", [0, 0, *[None] * 5, 0.01, 0, *[None] * 6, 0])
    fitted = early_warning.depeg_early_warning(
        prices(spark, rows + INCOMPLETE_READINGS), test_from=T0
    )
    assert collect_sorted_tuples(fitted.rows, "hour_start", "went_critical") == [
        (T0, False),
        (T0 + HOUR, True),
    ]


@pytest.mark.parametrize(
    ("learn", "prediction"),
    [
        (forecast.deviation_forecast, "forecast"),
        (early_warning.depeg_early_warning, "risk"),
    ],
    ids=["forecast", "early_warning"],
)
def test_predictions_do_not_leak_future_data(spark, learn, prediction):
    rng = np.random.default_rng(11)
    rows = [
        row
        for n in range(20)
        for row in make_hourly_readings(f"T{n}", rng.normal(0, 1.5e-4 * n, HOURS))
    ] + INCOMPLETE_READINGS
    test_from = T0 + 2 * DAY
    changed_from = T0 + 2 * DAY + HOUR
    altered_rows = [
        (token, ts, 0.5 if (ts or 0) >= changed_from else price)
        for token, ts, price in rows
    ]
    original_df, altered_df = (
        learn(prices(spark, history), test_from)
        .rows.where(f"hour_start < {changed_from}")
        .select("token", prediction)
        for history in (rows, altered_rows)
    )
    assert original_df.count() >= 15
    assert_same_rows(original_df, altered_df, {prediction: 1e-6})


def test_volatility_regimes_recover_synthetic_states(spark):
    rng = np.random.default_rng(12)
    true_states = np.repeat([0, 1, 0, 2, 0], [60, 40, 60, 40, 40])
    scales = np.array([2e-4, 3e-3, 5e-2])[true_states]
    rows = [
        row
        for n in range(8)
        for row in make_hourly_readings(f"T{n}", rng.exponential(scales))
    ]
    regimes_pdf = regimes.volatility_regimes(
        prices(spark, rows + INCOMPLETE_READINGS)
    ).toPandas()
    assert len(regimes_pdf) == len(rows)
    assert regimes_pdf.filter(like="_probability").sum(
        axis=1
    ).to_numpy() == pytest.approx(1)
    assert (
        np.mean(
            regimes_pdf["regime"]
            == np.array(regimes.REGIMES)[
                true_states[(regimes_pdf["hour_start"] - T0) // HOUR]
            ]
        )
        > 0.95
    )


def test_anomaly_scores_distinguish_injected_feed_faults_from_depeg(spark):
    rng = np.random.default_rng(13)
    series = {f"T{n}": rng.normal(0, 1e-4, HOURS) for n in range(40)}
    series["T0"][30] = 9
    for token in ("T1", "T2", "T3"):
        series[token][50:56] -= 0.05
    rows = [
        row
        for token, deviations in series.items()
        for row in make_hourly_readings(token, deviations)
    ]
    polled_at = T0 + HOURS * HOUR
    stale_responses_df = responses(
        spark, [(polled_at, make_address(4), encode_round_data(10**8, updated_at=T0))]
    )
    feeds_df = table(spark, schemas.FEEDS_SCHEMA, [("T4", make_address(4))])

    scores_df = anomaly_scores.learned_anomaly_scores(
        prices(spark, rows + INCOMPLETE_READINGS), stale_responses_df, feeds_df
    )
    assert scores_df.count() == len(rows) + 1
    assert collect_sorted_tuples(
        scores_df.where("verdict <> 'normal'"), "token", "hour_start", "verdict"
    ) == [
        ("T0", T0 + 30 * HOUR, "feed_fault"),
        *(
            (token, T0 + hour * HOUR, "depeg")
            for token in ("T1", "T2", "T3")
            for hour in range(50, 56)
        ),
        ("T4", polled_at, "feed_fault"),
    ]
