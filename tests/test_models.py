"""Test that models beat their baselines on holdout data without leakage and handle dirty or empty training data."""

from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from cartlake.definitions import build_standalone_sql
from cartlake.entities import (
    REVIEW_ANSWERED_AT,
    DELIVERED_AT,
    ENTITIES,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from cartlake.frames import create_report_df
from cartlake.models.anomalies import order_anomaly_scores
from cartlake.models.demand import category_demand_forecast, forecast_units
from cartlake.models.freight import freight_cost_model
from cartlake.models.lateness import late_delivery_model, open_order_lateness_risk
from cartlake.models.recommendations import (
    SMOOTHING,
    product_recommendations,
    recommend,
)
from cartlake.models.segments import customer_segments, with_segments
from cartlake.models.sentiment import review_text_model
from cartlake.models.store import ModelStore
from tests.archives import DAY_2, combine_archives, make_messy_archive, make_sale
from tests.compare import assert_same_rows, collect_rows, run_sql

SOLD_ITEMS_JOIN = "current_order_item JOIN current_order USING (order_id)"
# Expected holdout keys and labels for each model, i.e. every output column before the prediction.
HOLDOUT_QUERIES = {
    late_delivery_model: f"""SELECT order_id, {DELIVERED_AT}::DATE > {ESTIMATED_DELIVERY_AT}::DATE AS late FROM current_order
        WHERE order_status = 'delivered' AND {PURCHASED_AT} >= '2025-01-01' AND late IS NOT NULL""",
    freight_cost_model: f"""SELECT order_id, order_item_id, freight_value::DOUBLE FROM {SOLD_ITEMS_JOIN}
        WHERE freight_value >= 0 AND {PURCHASED_AT} >= '2025-01-01'""",
    review_text_model: f"""SELECT review_id, order_id, review_score < 3 FROM current_order_review
        WHERE review_score BETWEEN 1 AND 5 AND review_comment_message IS NOT NULL
          AND {REVIEW_ANSWERED_AT} >= '2025-01-01'""",
}


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, build_standalone_sql(sql))[1]


def get_validated_predictions(spark, model, data_dir: str) -> pd.DataFrame:
    """Return the model's output after asserting it has exactly the holdout rows, each with an in-range prediction."""
    predictions_df = model(spark, data_dir)
    rows = collect_rows(predictions_df)
    assert_same_rows(
        [row[:-1] for row in rows], run_reference_sql(data_dir, HOLDOUT_QUERIES[model])
    )
    assert rows and all(
        0 <= row[-1] <= (1e10 if model is freight_cost_model else 1) for row in rows
    )
    return pd.DataFrame(sorted(rows), columns=predictions_df.columns)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def read_archive(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(Path(data_dir, f"raw_{name}.parquet")).to_pylist()
        for name in ENTITIES
    }


def test_late_delivery_model_meets_auc_threshold_without_label_leakage(
    spark, sample_dir, archive_dir
):
    predictions = get_validated_predictions(spark, late_delivery_model, sample_dir)
    assert area_under_curve(predictions.late, predictions.late_probability) >= 0.7
    archive = read_archive(sample_dir)
    holdout_ids = set(predictions.order_id)
    for order in archive["order"]:
        if order["order_id"] in holdout_ids:
            order[DELIVERED_AT] = "2026-01-01"
    all_late = get_validated_predictions(
        spark, late_delivery_model, archive_dir(archive)
    )
    assert all_late.late.all()
    assert list(all_late.late_probability) == pytest.approx(
        list(predictions.late_probability)
    )


def test_open_order_scoring_trains_model_only_once(spark, archive_dir, tmp_path):
    archive = make_messy_archive()
    for order in archive["order"][::2]:
        order[DELIVERED_AT] = None
    data_dir = archive_dir(archive)
    sql = f"""SELECT order_id, {ESTIMATED_DELIVERY_AT}::DATE FROM current_order
              WHERE coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
                AND {DELIVERED_AT} IS NULL AND {PURCHASED_AT} IS NOT NULL AND {ESTIMATED_DELIVERY_AT} IS NOT NULL"""
    first_run, second_run = (
        collect_rows(open_order_lateness_risk(spark, data_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert_same_rows([row[:2] for row in first_run], run_reference_sql(data_dir, sql))
    assert first_run and all(0 < probability < 1 for _, _, probability in first_run)
    assert_same_rows(second_run, first_run)
    assert ModelStore(spark, str(tmp_path)).version == 1


def test_saved_model_predicts_higher_risk_for_earlier_delivery_estimate(
    spark, sample_dir, archive_dir, tmp_path
):
    late_delivery_model(spark, sample_dir, str(tmp_path))
    estimates = {"tight": "2024-12-24", "loose": "2025-02-20"}
    orders = (
        make_sale(DAY_2, name, order_status="shipped", **{ESTIMATED_DELIVERY_AT: day})
        for name, day in estimates.items()
    )
    scored_df = open_order_lateness_risk(
        spark, archive_dir(combine_archives(*orders)), str(tmp_path)
    )
    risks = dict(scored_df.drop("promised_day").collect())
    assert risks["tight"] > 2 * risks["loose"]


def test_freight_model_halves_mae_of_median_baseline(spark, sample_dir):
    predictions = get_validated_predictions(spark, freight_cost_model, sample_dir)
    sql = f"""SELECT median(freight_value::DOUBLE) FROM {SOLD_ITEMS_JOIN}
              WHERE freight_value >= 0 AND {PURCHASED_AT} < '2025-01-01'"""
    [(median,)] = run_reference_sql(sample_dir, sql)
    mae = (predictions.predicted_freight - predictions.freight_value).abs().mean()
    assert mae <= 0.5 * (median - predictions.freight_value).abs().mean()


def test_review_text_model_meets_auc_threshold(spark, sample_dir):
    predictions = get_validated_predictions(spark, review_text_model, sample_dir)
    assert (
        area_under_curve(predictions.unhappy, predictions.unhappy_probability) >= 0.75
    )


@pytest.mark.parametrize("model", HOLDOUT_QUERIES)
def test_model_drops_no_rows_on_dirty_input(spark, messy_dir, model):
    get_validated_predictions(spark, model, messy_dir)


@pytest.mark.parametrize("model", HOLDOUT_QUERIES)
def test_model_scores_rows_with_empty_training_set(spark, archive_dir, model):
    timestamps = dict.fromkeys(
        [PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT, REVIEW_ANSWERED_AT],
        "2025-01-20",
    )
    get_validated_predictions(
        spark,
        model,
        archive_dir(make_sale(DAY_2, review_comment_message="", **timestamps)),
    )


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_recommendations_are_complete_and_beat_popularity_baseline(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    sql = f"""SELECT customer_unique_id, product_id, {PURCHASED_AT} < '2025-01-01' AS is_past
              FROM {SOLD_ITEMS_JOIN} JOIN current_customer USING (customer_id)
              WHERE customer_unique_id IS NOT NULL AND product_id IS NOT NULL AND is_past IS NOT NULL"""
    for customer, product, is_train in run_reference_sql(data_dir, sql):
        (train if is_train else holdout)[customer].add(product)
    for customer, *recommendation in sorted(
        collect_rows(product_recommendations(spark, data_dir))
    ):
        recommendations[customer].append(recommendation)
    assert recommendations.keys() == train.keys()
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = Counter()
    for customer, purchased in train.items():
        candidates = [product for product in bestsellers if product not in purchased]
        ranks, products, scores = map(list, zip(*recommendations[customer]))
        assert ranks == list(range(1, min(10, len(candidates)) + 1))
        assert scores == sorted(scores, reverse=True)
        assert len(set(products) & set(candidates)) == len(ranks)
        hits.update(
            model=bool(holdout[customer] & set(products)),
            baseline=bool(holdout[customer] & set(candidates[:10])),
        )
    if data == "sample_dir":
        assert hits["model"] > 1.25 * hits["baseline"]


def test_recommendations_match_brute_force_scoring(spark, many_partitions):
    rng = Random(8)
    sizes = [70, 65, 30, *([1, 2, 6] * 25)]
    histories = {
        customer: rng.sample(range(70), size) for customer, size in enumerate(sizes)
    }
    buyer_counts = Counter()
    pair_counts = defaultdict(Counter)
    for history in histories.values():
        buyer_counts.update(history)
        for product in history:
            pair_counts[product].update(history)

    def score_product(history: list[int], product: int) -> float:
        confidences = (
            pair_counts[item][product] / (buyer_counts[item] + SMOOTHING)
            for item in history
            if pair_counts[item][product] > 1
        )
        affinity = max(confidences, default=0)
        return buyer_counts[product] / buyer_counts.total() + affinity

    purchases, expected = [], []
    for customer, history in histories.items():
        purchases += [
            (customer, str(product), purchased_at)
            for purchased_at, product in enumerate(history)
        ]
        ranked = sorted(
            (-score_product(history, candidate), str(candidate))
            for candidate in buyer_counts.keys() - history
        )
        expected += [
            (customer, rank, candidate, -neg_score)
            for rank, (neg_score, candidate) in enumerate(ranked[:10], start=1)
        ]
    purchases_df = create_report_df(
        spark,
        purchases,
        f"customer_unique_id int, product_id string, {PURCHASED_AT} int",
    )
    assert_same_rows(collect_rows(recommend(purchases_df)), expected)


def test_large_purchase_history_is_counted_without_pair_explosion(spark):
    bulk_buyer_df = spark.range(50_000).selectExpr(
        "0 AS customer_unique_id", "string(id) AS product_id"
    )
    other_buyers_df = create_report_df(
        spark,
        [(1, "7"), (1, "49999"), (2, "7"), (3, "8"), (4, "8")],
        bulk_buyer_df.schema,
    )
    recommendations_df = recommend(bulk_buyer_df.union(other_buyers_df), count=1)
    assert (
        recommendations_df.where("customer_unique_id = 2").first().product_id == "49999"
    )


def test_segments_have_low_inertia_and_are_numbered_by_spend(spark, sample_dir):
    customers = customer_segments(spark, sample_dir).toPandas()
    features = pd.concat(
        [
            customers.recency_days,
            np.log(customers.frequency),
            np.log1p(customers.monetary),
        ],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((features - features.groupby(customers.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.3 * (features**2).to_numpy().sum()
    mean_spend = customers.groupby("segment").monetary.mean()
    assert list(mean_spend.sort_values(ascending=False).index) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    ("spends", "segments"),
    [([], []), ([5.0, 5.0], [1, 1]), ([1.0, 1.0, 9.0], [2, 2, 1])],
)
def test_segmentation_handles_fewer_distinct_customers_than_segments(
    spark, spends, segments
):
    customers_df = create_report_df(
        spark,
        [(3, 1, spend) for spend in spends],
        "recency_days int, frequency bigint, monetary double",
    )
    assert [row.segment for row in with_segments(customers_df).collect()] == segments


@pytest.mark.parametrize("growth", [0.96, 1.04])
def test_forecast_is_robust_to_outlier_purchase_dates(spark, growth):
    def run_forecast(*outlier_weeks: int) -> list[float]:
        weekly_sales = [("a", week, round(40 * growth**week)) for week in range(-40, 0)]
        rows = [*weekly_sales, *(("a", week, 1) for week in outlier_weeks)]
        sales_df = create_report_df(
            spark, rows, "product_category_name string, week int, units bigint"
        )
        return [
            row.forecast_units
            for row in sorted(forecast_units(sales_df, 8, max_growth=0.05).collect())
        ]

    baseline = run_forecast()
    assert baseline == pytest.approx([40 * growth**week for week in range(8)], rel=0.03)
    for week_in_1970_or_1500 in (-2871, -27_395):
        assert run_forecast(week_in_1970_or_1500) == pytest.approx(baseline, rel=0.001)


@pytest.mark.parametrize(("scale", "bound"), [("sf0.01", 1.0), ("sf0.1", 0.8)])
def test_forecast_beats_prior_year_mean_baseline(spark, sample_dir, scale, bound):
    sample_dir = str(Path(sample_dir).with_name(scale))
    sql = f"""SELECT product_category_name, floor(({PURCHASED_AT}::DATE - DATE '2025-01-06') / 7)::INT AS week
              FROM {SOLD_ITEMS_JOIN} JOIN current_product USING (product_id)
              WHERE product_category_name IS NOT NULL AND week IS NOT NULL"""
    sales = run_reference_sql(sample_dir, sql)
    weekly_units = Counter(sales)
    prior_year_units = Counter(category for category, week in sales if -52 <= week < 0)
    mondays = pd.date_range("2025-01-06", periods=8, freq="7D").date
    train_categories = {category for category, week in sales if week < 0}
    forecasts = collect_rows(category_demand_forecast(spark, sample_dir))
    expected = [
        (category, monday, weekly_units[category, week])
        for category in train_categories
        for week, monday in enumerate(mondays)
    ]
    assert_same_rows([row[:3] for row in forecasts], expected)
    error = sum(abs(forecast - actual) for _, _, actual, forecast in forecasts)
    assert error < bound * sum(
        abs(prior_year_units[category] / 52 - actual)
        for category, _, actual, _ in forecasts
    )


def test_anomaly_score_is_finite_for_extreme_amounts(spark, archive_dir):
    extreme_sale = make_sale(
        DAY_2, "o2", price="-9999999999.99", payment_installments="-2147483648"
    )
    scores = order_anomaly_scores(
        spark, archive_dir(combine_archives(make_sale(DAY_2), extreme_sale))
    ).toPandas()
    assert len(scores) == 2 and np.isfinite(scores.anomaly_score).all()


def test_anomalous_orders_are_flagged_with_reason(spark, sample_dir, archive_dir):
    defaults = {
        "price": "80.00",
        "freight_value": "14.00",
        "payment_value": "94.00",
        "product_weight_g": "600",
    }
    injected_orders = {
        "usual": {},
        "payment": {"payment_value": "940.00"},
        "freight": {"freight_value": "900.00", "payment_value": "980.00"},
        "delivery_time": {DELIVERED_AT: "2024-11-01"},
    }
    orders = (
        make_sale(
            DAY_2,
            name,
            customer_id=name,
            customer_unique_id=name,
            **defaults | overrides,
        )
        for name, overrides in injected_orders.items()
    )
    scores = order_anomaly_scores(
        spark, archive_dir(combine_archives(read_archive(sample_dir), *orders))
    ).toPandas()
    assert scores.order_id.is_unique and np.isfinite(scores.anomaly_score).all()
    assert scores.is_anomaly.mean() == pytest.approx(0.01, abs=0.002)
    flagged = scores[scores.is_anomaly & scores.order_id.isin(injected_orders)]
    assert dict(zip(flagged.order_id, flagged.main_reason)) == {
        name: name for name in injected_orders if name != "usual"
    }
