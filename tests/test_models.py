"""Tests evaluating the models on held-out sales."""

from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.builders import archive, utc_datetime, purchase
from tests.compare import assert_same_rows, to_records, to_sorted_tuples
from tillstream.models.anomalies import BuyingHabits
from tillstream.models.forecast import forecast_orders
from tillstream.models.recommend import recommend
from tillstream.models.repeat import score_repeat_buyers
from tillstream.models.segments import segment_buyers
from tillstream.operators.purchases import decode_purchases, filter_valid_purchases
from tillstream.plans import inputs, live_buyers, predictions

CUTOFF = predictions.TRAINING_ENDS
NAIVE_CUTOFF = CUTOFF.replace(tzinfo=None)


def table(df) -> pd.DataFrame:
    return pd.DataFrame(to_records(df))


def past_and_future(spark, data_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    sales = table(inputs.read_archived_sales(spark, data_dir))
    is_train = sales.transaction_time < NAIVE_CUTOFF
    return sales[is_train], sales[~is_train]


def test_forecast_outperforms_mean_baseline(spark, shop_dir):
    train, holdout = past_and_future(spark, shop_dir)
    forecast = table(predictions.forecast_hourly_orders(spark, shop_dir)).sort_values(
        "hour_start"
    )
    horizon = pd.date_range(NAIVE_CUTOFF, periods=168, freq="h")
    actual = (
        holdout.transaction_time.dt.floor("h")
        .value_counts()
        .reindex(horizon, fill_value=0)
    )
    assert list(zip(forecast.hour_start, forecast.actual_orders)) == list(
        actual.items()
    )

    train_hours = (
        NAIVE_CUTOFF - train.transaction_time.min().floor("h")
    ) / pd.Timedelta(hours=1)
    baseline_mae = (actual - len(train) / train_hours).abs().mean()
    assert (
        forecast.predicted_orders - forecast.actual_orders
    ).abs().mean() < 0.4 * baseline_mae


def test_repeat_scores_rank_buyers_and_match_repeat_rate(spark, shop_dir):
    train, holdout = past_and_future(spark, shop_dir)
    buyers = table(predictions.repeat_purchase_scores(spark, shop_dir))
    assert (
        dict(zip(buyers.user_id, buyers.past_orders))
        == train.user_id.value_counts().to_dict()
    )
    next_week = holdout[holdout.transaction_time < NAIVE_CUTOFF + pd.Timedelta(days=7)]
    assert list(buyers.bought) == list(buyers.user_id.isin(next_week.user_id))

    pos_scores = buyers.score[buyers.bought].values
    neg_scores = buyers.score[~buyers.bought].values
    assert (pos_scores[:, None] > neg_scores).mean() > 0.8
    assert buyers.score.mean() == pytest.approx(buyers.bought.mean(), abs=0.1)


@pytest.mark.parametrize("hot_buyer", [False, True])
def test_repeat_scores_are_robust_to_single_minute_spike(spark, shop_dir, hot_buyer):
    def skew_column(name: str, value: object):
        return when(F.hash("message_id", lit(name)) % 3 == 0, value).otherwise(
            col(name)
        )

    skewed_time = skew_column("transaction_time", utc_datetime("2024-02-29 10:00:00"))
    sales_df = inputs.read_archived_sales(spark, shop_dir).withColumn(
        "transaction_time", skewed_time
    )
    sales_df = (
        sales_df.withColumn("user_id", skew_column("user_id", -1))
        if hot_buyer
        else sales_df
    )
    buyers = table(score_repeat_buyers(sales_df, CUTOFF))
    pos_scores = buyers.score[buyers.bought].values
    neg_scores = buyers.score[~buyers.bought].values
    assert (pos_scores[:, None] > neg_scores).mean() > 0.8
    assert buyers.score.mean() == pytest.approx(buyers.bought.mean(), abs=0.12)


@pytest.mark.parametrize(
    ("model", "outcome"),
    [(forecast_orders, "actual_orders"), (score_repeat_buyers, "bought")],
)
def test_holdout_sales_do_not_leak_into_predictions(spark, data_dir, model, outcome):
    sales_df = inputs.read_archived_sales(spark, data_dir)
    train_df = sales_df.where(col("transaction_time") < CUTOFF)
    assert_same_rows(
        model(sales_df, CUTOFF).drop(outcome), model(train_df, CUTOFF).drop(outcome)
    )


def test_repeat_scores_are_valid_probabilities_with_insufficient_history(spark):
    sales_df = archive(spark, [purchase(user_id=1), purchase(), purchase("2024-01-02")])
    scored_df = score_repeat_buyers(sales_df, utc_datetime("2024-01-04"))
    one_order_score, two_order_score = (
        score for _, _, score, _ in to_sorted_tuples(scored_df)
    )
    assert 0 < one_order_score < two_order_score < 1


def test_five_segments_explain_most_of_the_variance(spark, shop_dir):
    buyers = table(predictions.user_segments(spark, shop_dir))
    features = np.log1p(buyers[["total_orders", "avg_order_value"]]).join(
        buyers.recency_days
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(buyers.segment).transform("mean")
    assert set(buyers.segment) == {0, 1, 2, 3, 4}
    assert np.square(residuals.values).sum() < 0.5 * np.square(features.values).sum()


def test_identical_buyers_share_a_segment(spark):
    sales_df = archive(spark, [purchase(user_id=user) for user in (1, 2, None)])
    assert to_sorted_tuples(segment_buyers(sales_df)) == [
        (1, 1, 10.0, 0, 0),
        (2, 1, 10.0, 0, 0),
    ]


def products_by_buyer(sales: pd.DataFrame) -> pd.Series:
    return (
        sales.dropna(subset=["user_id", "product_id"])
        .groupby("user_id")
        .product_id.agg(set)
    )


def test_recommendations_outperform_popularity_baseline(spark, shop_dir):
    train, holdout = map(products_by_buyer, past_and_future(spark, shop_dir))
    recs = table(predictions.recommend_products(spark, shop_dir))
    recs_by_user = products_by_buyer(recs)
    buyer_counts = train.explode().value_counts()
    popular = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    assert recs.groupby("user_id").pick_rank.agg(sorted).tolist() == [
        [*range(1, 11)]
    ] * len(train)

    hits = baseline_hits = 0
    for user, seen in train.items():
        assert len(recs_by_user[user].intersection(popular) - seen) == 10
        relevant = holdout.get(user, set())
        hits += len(relevant & recs_by_user[user])
        baseline_hits += len(
            relevant.intersection(islice((p for p in popular if p not in seen), 10))
        )
    assert hits > 1.5 * baseline_hits


def test_recommendations_are_independent_of_rule_tile_size(
    spark, awkward_dir, monkeypatch
):
    expected = to_sorted_tuples(predictions.recommend_products(spark, awkward_dir))
    monkeypatch.setattr("tillstream.models.recommend.RULES_PER_TILE", 100)
    assert (
        to_sorted_tuples(predictions.recommend_products(spark, awkward_dir)) == expected
    )


def test_recommends_all_unpurchased_products_in_small_catalog(spark):
    interactions = [
        (1, 10),
        (1, 20),
        (1, 30),
        (2, 10),
        (2, 10),
        (3, 20),
        (None, 40),
        (4, None),
    ]
    sales_df = archive(
        spark, [purchase(user_id=user, product_id=item) for user, item in interactions]
    )
    assert to_sorted_tuples(recommend(sales_df)) == [
        (2, 1, 20),
        (2, 2, 30),
        (3, 1, 10),
        (3, 2, 30),
    ]


def test_injected_anomalies_are_flagged_on_correct_field(spark, shop_dir):
    sales_df = inputs.read_archived_sales(spark, shop_dir)
    model = BuyingHabits.learn(sales_df.where(col("transaction_time") < CUTOFF))
    holdout_df = sales_df.where(col("transaction_time") >= CUTOFF).where("quantity > 0")
    known_product_sales_df = holdout_df.join(model.products, "product_id", "left_semi")

    def get_flagged_fields(df) -> pd.Series:
        return table(model.score(df)).unusual_field

    assert get_flagged_fields(holdout_df).notna().mean() < 0.02
    for field, factor in (("price", 10), ("price", 0.1), ("quantity", 100)):
        anomalous_df = known_product_sales_df.withColumn(field, col(field) * factor)
        assert (get_flagged_fields(anomalous_df) == field).mean() > 0.9


def test_every_streamed_sale_is_scored(spark, data_dir):
    scored = table(live_buyers.stream_unusual_purchases(spark, data_dir))
    sales_df = filter_valid_purchases(
        decode_purchases(inputs.raw_topic(spark, data_dir).read())
    )
    assert sorted(scored.message_id) == sorted(table(sales_df).message_id)
    assert np.isfinite(scored.score).all()
    assert list(scored.flagged) == list(scored.unusual_field.notna())
    assert 0 < scored.flagged.mean() < 0.05
