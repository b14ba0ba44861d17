"""Tests for jobs with no SQL equivalent, using brute-force references or out-of-sample accuracy."""

import json
import math
from collections import Counter
from datetime import date
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from closebell import Market
from closebell.analytics import risk
from closebell.models import comovement, factor, sectors, styles, volatility
from closebell.plans import income, models
from tests.support import (
    assert_same_rows,
    get_data_dir,
    make_quote_history,
    write_feeds,
    listed,
    rows_of,
    run_reference_sql,
    run_reference_sql_as_pandas,
    weekdays,
)


@pytest.fixture(params=["generated", "messy"])
def source(request, messy_source):
    return get_data_dir("sf0.1") if request.param == "generated" else messy_source


def make_returns_df(session, matrix):
    """Unpivot a matrix with one row per ticker (T000, T001, ...) into Spark and pandas DataFrames, dropping NaNs."""
    wide = pd.DataFrame(
        matrix, [f"T{i:03d}" for i in range(len(matrix))], weekdays(matrix.shape[1])
    )
    long = (
        wide.rename_axis("ticker")
        .reset_index()
        .melt("ticker", var_name="date", value_name="daily_return")
        .dropna()
    )
    return (
        session.createDataFrame(long, "ticker string, date date, daily_return double"),
        long,
    )


def normalize_returns(returns):
    wide = returns.pivot(index="ticker", columns="date", values="daily_return").clip(
        -0.2, 0.2
    )
    wide = wide[(wide.count(axis=1) >= 60) & (wide.nunique(axis=1) > 1)]
    centered = wide.sub(wide.mean(axis=1), axis=0).fillna(0)
    return centered.div(np.linalg.norm(centered, axis=1), axis=0)


def assert_finds_true_pairs(pairs_df, returns):
    normalized = normalize_returns(returns)
    similarities = normalized.to_numpy() @ normalized.to_numpy().T
    pair_indices = np.argwhere(np.triu(similarities, 1) >= 0.8)
    expected = {
        (normalized.index[a], normalized.index[b]): similarities[a, b]
        for a, b in pair_indices
    }
    rows = pairs_df.collect()
    actual = {(a, b): similarity for a, b, similarity in rows}
    assert len(actual) == len(rows) >= 0.95 * len(expected)
    assert actual == pytest.approx({pair: expected[pair] for pair in actual}, abs=1e-12)
    return len(expected)


def assert_is_first_component(loadings_df, returns):
    normalized = normalize_returns(returns)
    expected = normalized @ np.linalg.svd(normalized, full_matrices=False).Vh[0]
    actual = loadings_df.toPandas().set_index("ticker")
    assert actual.loading.to_dict() == pytest.approx(
        (expected * np.sign(expected.sum())).to_dict(), abs=1e-6
    )
    assert actual.explained_share.unique() == pytest.approx(
        [(expected**2).mean()], abs=1e-10
    )


def test_comoving_pairs(spark, source):
    assert_finds_true_pairs(
        models.approx_comoving_pairs(spark, source),
        run_reference_sql_as_pandas(source, "finite_returns"),
    )


def test_lsh_finds_pairs_near_similarity_threshold(spread_out):
    rng = np.random.default_rng(0)
    originals = rng.normal(0, 0.02, (400, 100))
    exact_copies = np.repeat(originals[:1], 30, axis=0)
    noisy_copies = originals + rng.normal(0, 0.0145, (400, 100))
    returns_df, returns = make_returns_df(
        spread_out, np.vstack([originals, noisy_copies, exact_copies])
    )
    assert (
        assert_finds_true_pairs(
            comovement.find_comoving_pairs(returns_df, bucket_size=4), returns
        )
        > 700
    )


def test_peers_are_exact_when_industry_spans_multiple_blocks(spread_out):
    rng = np.random.default_rng(0)
    matrix = np.where(
        rng.random((40, 130)) < 0.25, np.nan, rng.normal(0, 0.02, (40, 130))
    )
    matrix[1:6] = matrix[0]
    matrix[6] = np.r_[np.full(62, 0.01), rng.normal(-0.5, 0.1, 68)]
    matrix[7] = np.r_[rng.normal(0, 0.02, 62), np.full(68, np.nan)]
    returns_df, returns = make_returns_df(spread_out, matrix)
    registry_df = returns_df.select(
        "ticker", F.lit("Ports").alias("industry")
    ).distinct()

    correlations = returns.pivot(
        index="date", columns="ticker", values="daily_return"
    ).corr(min_periods=60)
    expected = []
    for ticker, scores in correlations.items():
        ranked = sorted(
            scores.drop(ticker).dropna().items(),
            key=lambda item: (-round(item[1], 8), item[0]),
        )
        for rank, (peer, score) in enumerate(ranked, start=1):
            expected.append((ticker, rank, peer, pytest.approx(score, abs=1e-10)))
    for top_k, block_size in [(3, 7), (39, 1)]:
        peers_df = comovement.find_correlated_peers(
            returns_df, registry_df, top_k, block_size=block_size
        )
        assert rows_of(peers_df, "ticker", "place", "peer", "correlation") == [
            row for row in expected if row[1] <= top_k
        ]


def test_factor_loadings(spark, source):
    assert_is_first_component(
        models.market_factor_loadings(spark, source),
        run_reference_sql_as_pandas(source, "finite_returns"),
    )


def test_factor_loadings_converge_without_dominant_component(spread_out):
    returns_df, returns = make_returns_df(
        spread_out, np.random.default_rng(0).normal(0, 0.02, (200, 300))
    )
    assert_is_first_component(factor.compute_factor_loadings(returns_df), returns)


def test_style_clusters_are_compact_and_use_expected_features(spark, source):
    assets = (
        models.cluster_assets(spark, source).toPandas().set_index("ticker").sort_index()
    )
    returns = run_reference_sql_as_pandas(source, "finite_returns")
    returns = returns.assign(
        move=returns.daily_return.clip(-0.2, 0.2),
        size=np.log1p(returns.volume.fillna(0).clip(0)),
    )
    expected = returns.groupby("ticker").agg(
        {"move": ["count", "mean", "std"], "size": "mean"}
    )
    features = assets[list(styles.STYLE_FEATURES)]
    np.testing.assert_allclose(
        features, expected[expected.move["count"] >= 60].iloc[:, 1:], atol=1e-12
    )

    points = (features - features.mean()) / features.std()
    centroids = points.groupby(assets.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(8))
    assert (distances.argmin(axis=1) == assets.cluster_id).mean() >= 0.97
    assert (
        distances[np.arange(len(assets)), assets.cluster_id].sum()
        <= 0.4 * (points**2).to_numpy().sum()
    )


@pytest.mark.parametrize("n_distinct", [1, 5])
def test_fifty_assets_fill_all_clusters_despite_duplicate_features(spark, n_distinct):
    rows = [
        (f"T{i}", 0.1 * (i % n_distinct), 0.3, (i % n_distinct) ** 2.0)
        for i in range(50)
    ]
    clustered_df = styles.cluster_styles(
        spark.createDataFrame(rows, ["ticker", *styles.STYLE_FEATURES])
    )
    assert [
        cluster
        for cluster, _ in sorted(
            set(rows_of(clustered_df, "cluster_id", "mean_return"))
        )
    ] == list(range(8))


def test_kmeans_converges_from_poor_initial_centroids(spark):
    points_df = spark.createDataFrame(
        [(f"T{x}", [x - 29.5, 0.0, 0.0]) for x in range(60)], ["ticker", "point"]
    )
    clustered_df = styles._run_kmeans(
        points_df, {0: [-29.0, 0.0, 0.0], 1: [-28.0, 0.0, 0.0]}, n_required=2
    )
    assets = clustered_df.select(F.col("point")[0].alias("x"), "cluster_id").toPandas()
    nearest = np.abs(
        assets.x.to_numpy()[:, None] - assets.groupby("cluster_id").x.mean().to_numpy()
    ).argmin(axis=1)
    assert (nearest == assets.cluster_id).mean() >= 0.97


def test_small_set_of_identical_assets_shares_one_cluster(spark):
    features_df = spark.createDataFrame(
        [(ticker, 0.0, 0.0, 1.0) for ticker in "AB"], ["ticker", *styles.STYLE_FEATURES]
    )
    assert rows_of(styles.cluster_styles(features_df), "cluster_id") == [(0,), (0,)]


def test_outperformance_probabilities_match_reference_logistic_regression(
    spark, source
):
    months = run_reference_sql_as_pandas(source, "asset_periods").dropna()
    months = months[months.period.str.len() == 7]
    excess = {
        (row.ticker, pd.Period(row.period)): row.return_pct - row.benchmark_pct
        for row in months.itertuples()
    }
    lagged = {
        (ticker, month): [excess.get((ticker, month - lag)) for lag in (1, 2, 3)]
        for ticker, month in excess
    }
    features = {
        key: np.r_[1, np.clip(values, -20, 20) / 20]
        for key, values in lagged.items()
        if None not in values
    }
    x_train = np.array([row for key, row in features.items() if key[1].year == 2022])
    y_train = np.array(
        [round(excess[key], 8) > 0 for key in features if key[1].year == 2022]
    )
    weights = np.zeros(4)

    def predict_proba(x):
        return 1 / (1 + np.exp(-x @ weights))

    for _ in range(5000):
        weights -= (
            (x_train.T @ (predict_proba(x_train) - y_train) + weights * [0, 1, 1, 1])
            * 2
            / len(x_train)
        )

    expected = [
        (
            ticker,
            str(month),
            round(excess[ticker, month], 8) > 0,
            pytest.approx(predict_proba(row), abs=1e-9),
        )
        for (ticker, month), row in sorted(features.items())
        if month.year > 2022
    ]
    assert (
        expected
        and rows_of(models.predict_benchmark_beaters(spark, source)) == expected
    )


def test_probability_is_null_for_single_class_training_data(spark, tmp_path):
    rates = [{"data": f"{day:%d/%m/%Y}", "valor": "0.04"} for day in weekdays(270)]
    source = write_feeds(
        tmp_path,
        listings_raw=listed("A"),
        quotes_raw=make_quote_history("A.SA", [1.0] * 270),
        rates_raw=rates,
    )
    assert rows_of(models.predict_benchmark_beaters(spark, source)) == [
        ("A.SA", "2023-01", False, None)
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_volatility_forecasts_beat_previous_month_baseline(spark, scale):
    returns = run_reference_sql_as_pandas(get_data_dir(scale), "finite_returns")
    returns["month"] = pd.to_datetime(returns.date).dt.to_period("M")
    stats = returns.groupby(["ticker", "month"]).daily_return.agg(["count", "std"])
    monthly_vol = (
        (stats["std"] * math.sqrt(252))[stats["count"] >= 10]
        .loc[lambda values: values > 1e-6]
        .to_dict()
    )
    expected = [
        pytest.approx((ticker, str(month), monthly_vol[ticker, month - 1], value))
        for (ticker, month), value in monthly_vol.items()
        if month.year > 2022 and (ticker, month - 1) in monthly_vol
    ]
    rows = rows_of(models.forecast_volatility(spark, get_data_dir(scale)))
    assert [row[:4] for row in rows] == expected
    previous, realized, forecast = np.log([row[2:] for row in rows]).T
    assert np.mean((forecast - realized) ** 2) <= 0.7 * np.mean(
        (previous - realized) ** 2
    )


def test_volatility_forecast_has_no_lookahead_bias(spark, messy_source):
    returns_df = Market(spark, messy_source).returns()
    shock_multiplier = F.when(F.col("date") >= "2023-02-01", 3).otherwise(1)
    shocked_df = returns_df.withColumn(
        "daily_return", F.col("daily_return") * shock_multiplier
    )
    before_df, after_df = (
        volatility.forecast_volatility(volatility.compute_monthly_volatility(df), 2022)
        .where("period <= '2023-02'")
        .select("ticker", "period", "forecast")
        for df in (returns_df, shocked_df)
    )
    assert before_df.where("period = '2023-02'").count()
    assert_same_rows(after_df, before_df)


def test_held_out_sector_predictions_beat_majority_class_baseline(spark):
    companies = models.infer_missing_sector(spark, get_data_dir("sf0.1")).toPandas()
    labeled = companies.dropna()
    assert companies.ticker.is_unique and set(companies.predicted_sector) <= set(
        labeled.known_sector
    )
    baseline_errors = len(labeled) - labeled.known_sector.value_counts().max()
    assert (
        labeled.predicted_sector != labeled.known_sector
    ).sum() <= baseline_errors / 3


def test_classifies_only_tickers_whose_first_profile_has_summary_string(
    spark, tmp_path
):
    summaries = [
        ("A", "Ships."),
        ("B", "12"),
        ("C", "N/A"),
        ("D", 12),
        ("E", ["Ships."]),
        ("F", ""),
        ("F", "Ships."),
    ]
    payloads = [
        {"symbol": f"{symbol}.SA", "sector": "Ports", "longBusinessSummary": text}
        for symbol, text in summaries
    ]
    profiles = [
        {"requested_ticker": payload["symbol"], "payload": json.dumps(payload)}
        for payload in payloads
    ]
    source = write_feeds(
        tmp_path, listings_raw=listed(*"ABCDEF"), profiles_raw=profiles
    )
    assert rows_of(models.infer_missing_sector(spark, source)) == [
        (f"{name}.SA", "Ports", "Ports") for name in "ABC"
    ]


def test_single_labeled_company_is_used_for_all_predictions_except_its_own(spark):
    rows = [("A", "Ports", "Ships."), ("B", None, "Loans."), ("C", None, "...")]
    companies_df = spark.createDataFrame(
        rows, "ticker string, known_sector string, summary string"
    )
    assert [row[2] for row in rows_of(sectors.predict_sectors(companies_df))] == [
        None,
        "Ports",
        "Ports",
    ]


def test_sector_predictions_match_leave_one_out_naive_bayes(spread_out):
    rng = Random(0)
    docs = [rng.choices("abcdefgh", k=rng.randrange(9)) for _ in range(60)]
    labels = ["Alone", *rng.choices(["Ports", "Banks", "Mines", None], k=59)]

    def predict_leave_one_out(held_out_index):
        scores = {}
        for sector in sorted(
            {label for i, label in enumerate(labels) if label and i != held_out_index}
        ):
            train_docs = [
                doc
                for i, doc in enumerate(docs)
                if labels[i] == sector and i != held_out_index
            ]
            word_counts = Counter(word for doc in train_docs for word in doc)
            likelihoods = [
                (word_counts[word] + 1) / (word_counts.total() + 9)
                for word in docs[held_out_index]
            ]
            scores[sector] = math.prod(likelihoods, start=len(train_docs) + 1)
        return max(scores, key=scores.get)

    rows = [
        (f"T{i:02d}", label, " ".join(doc).upper() + ".")
        for i, (label, doc) in enumerate(zip(labels, docs))
    ]
    companies_df = spread_out.createDataFrame(
        rows, "ticker string, known_sector string, summary string"
    )
    assert [row[2] for row in rows_of(sectors.predict_sectors(companies_df))] == [
        predict_leave_one_out(i) for i in range(60)
    ]
    unlabeled_df = sectors.predict_sectors(companies_df.where("known_sector IS NULL"))
    assert rows_of(unlabeled_df, "predicted_sector") == [(None,)] * labels.count(None)


def test_flags_injected_anomalies_but_not_corporate_actions(spark, tmp_path):
    rng = np.random.default_rng(0)
    activity = rng.normal(size=300)
    closes = 50 * np.exp(np.cumsum(rng.normal(0, 0.01, 300)))
    ranges = 0.03 + 0.005 * activity
    volumes = np.exp(12 + 0.3 * activity + rng.normal(0, 0.03, 300))
    closes[50:] *= 0.85
    volumes[100] *= 30
    ranges[150], volumes[150] = 0.03 + 0.005 * 2.2, math.exp(12 - 0.3 * 2.2)
    closes[200:] /= 10
    volumes[200:] *= 10
    dividend = round(closes[250] / 5, 6)
    closes[250:] *= 0.8

    quotes = make_quote_history("A.SA", closes.tolist())
    for quote, log_range, volume in zip(quotes, ranges, volumes):
        quote.update(
            low=quote["close"],
            high=quote["close"] * math.exp(log_range),
            volume=int(volume),
        )
    quotes[10].update(high=None, volume=-1)
    source = write_feeds(
        tmp_path,
        listings_raw=listed("A", "NEW", "FLAT"),
        quotes_raw=quotes
        + make_quote_history("NEW.SA", [1.0, 9.0])
        + make_quote_history("FLAT.SA", [1.0] * 30),
        splits_raw=[{"ticker": "A.SA", "date": quotes[200]["date"], "ratio": 10.0}],
        dividends_raw=[
            {
                "ticker": "A.SA",
                "date": quotes[250]["date"],
                "amount": Decimal(f"{dividend:.6f}"),
            }
        ],
    )
    scores = (
        models.unusual_trading_scores(spark, source)
        .toPandas()
        .sort_values(["ticker", "date"], ignore_index=True)
    )
    assert list(scores.index[scores.is_unusual.eq(True)]) == [50, 100, 150]
    assert list(scores.main_signal[[50, 100]]) == ["return", "volume"]
    assert scores.score[10] == pytest.approx(abs(scores.return_z[10]))
    assert (
        scores.score[scores.ticker == "FLAT.SA"].eq(0).all()
        and scores.score[scores.ticker == "NEW.SA"].isna().all()
    )

    z_scores = scores.loc[:299, ["return_z", "range_z", "volume_z"]]
    inliers = z_scores.where(z_scores.abs() <= 3, 0).to_numpy()
    inliers = inliers / np.linalg.norm(inliers, axis=0)
    precision_matrix = np.linalg.inv((300 * inliers.T @ inliers + 10 * np.eye(3)) / 310)
    complete_rows = z_scores.dropna()
    mahalanobis_distances = np.sqrt(
        np.einsum("ni,ij,nj->n", complete_rows, precision_matrix, complete_rows)
    )
    np.testing.assert_allclose(scores.score[complete_rows.index], mahalanobis_distances)


def test_scores_are_finite_on_messy_bars(spread_out, messy_source):
    scores = models.unusual_trading_scores(spread_out, messy_source).toArrow()
    key_cols = ["ticker", "date"]
    assert_same_rows(
        scores.select(key_cols),
        run_reference_sql(messy_source, "usable_closes").select(key_cols),
    )
    assert np.isfinite(scores["score"].drop_null()).all()


def test_irr_equates_present_value_of_cash_flows_to_cost(spark, source):
    events = {}
    for event_type, query_name in enumerate(("valid_splits", "valid_payments")):
        for ticker, day, value in run_reference_sql_as_pandas(
            source, query_name
        ).itertuples(index=False):
            events.setdefault(ticker, []).append((day, event_type, float(value)))

    expected = []
    for ticker, quotes in (
        run_reference_sql_as_pandas(source, "usable_closes")
        .sort_values("date")
        .groupby("ticker")
    ):
        (buy_date, cost), (sell_date, proceeds) = (
            quotes[["date", "close"]].iloc[[0, -1]].itertuples(index=False)
        )
        if (sell_date - buy_date).days < 90:
            continue
        shares, cash_flows = 1.0, []
        for day, is_cash, value in sorted(
            [*events.get(ticker, []), (sell_date, 1, proceeds)]
        ):
            if buy_date < day <= sell_date and is_cash:
                cash_flows.append(((day - buy_date).days / 365, shares * value))
            elif buy_date < day <= sell_date:
                shares *= value
        low, high = -60.0, 60.0
        for _ in range(80):
            mid = (low + high) / 2
            present_value = sum(
                cash * math.exp(-mid * years) for years, cash in cash_flows
            )
            low, high = (mid, high) if present_value > cost else (low, mid)
        expected.append(
            (
                ticker,
                (sell_date - buy_date).days,
                pytest.approx(100 * math.expm1(low), rel=1e-9, abs=1e-9),
            )
        )
    assert expected and rows_of(income.holding_irr(spark, source)) == expected


def test_irr_is_100_percent_when_price_doubles_in_one_year(spark, tmp_path):
    quotes = make_quote_history("A.SA", [5.0]) + make_quote_history(
        "A.SA", [10.0], date(2023, 1, 3)
    )
    source = write_feeds(tmp_path, listings_raw=listed("A"), quotes_raw=quotes)
    assert rows_of(income.holding_irr(spark, source)) == [
        ("A.SA", 365, pytest.approx(100))
    ]


@pytest.mark.parametrize("decay", [0.94, 0.1])
def test_ewma_volatility_matches_recursive_formula_over_100_years(spark, decay):
    daily_returns = np.random.default_rng(0).normal(0, 0.02, (1, 26_000))
    daily_returns[0, 100:400] = 0
    returns_df, _ = make_returns_df(spark, daily_returns)
    variance = (
        pd.Series(daily_returns[0] ** 2).ewm(alpha=1 - decay, adjust=False).mean()
    )
    actual = risk.ewma_volatility(returns_df, decay).orderBy("date").toPandas()
    np.testing.assert_allclose(actual.volatility, np.sqrt(252 * variance), rtol=1e-10)
