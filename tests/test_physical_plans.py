"""Physical plan checks for queries that must scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import expr

from tests.builders import utc_datetime, with_message_metadata, purchase, write_table
from tillstream.operators.conform import loadable_totals
from tillstream.operators.totals import feed_totals
from tillstream.plans import buyers, inputs, products, quality, sales, store
from tillstream.scaling.joins import BROADCAST_BYTES_SETTING, join_lookup
from tillstream.schemas import ARCHIVED_PURCHASE_SCHEMA
from tillstream.session import session_settings


@pytest.fixture
def explained(capsys):
    """Provide a function that returns a DataFrame's physical plan as text."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_minute_sales_pushes_down_filters_and_shuffles_only_totals(
    spark, awkward_dir, explained
):
    plan = explained(sales.minute_sales(spark, awkward_dir))
    assert get_plan_operators(plan)[-4:-1] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert get_plan_operators(plan).count("Exchange") == 1
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(price.*In\(payment_type", plan
    )
    assert not re.search(r"ReadSchema: .*(order_id|user_id|quantity|received_at)", plan)


@pytest.mark.parametrize(
    ("operator", "topic"),
    [(feed_totals, inputs.raw_topic), (loadable_totals, inputs.totals_topic)],
)
def test_messages_are_parsed_once_without_python_udfs(
    spark, awkward_dir, explained, operator, topic
):
    plan = explained(operator(topic(spark, awkward_dir).read()))
    assert plan.count("from_json(") == 1
    assert "Python" not in " ".join(get_plan_operators(plan))


@pytest.mark.parametrize(
    "report",
    [
        sales.minute_sales_series,
        sales.sales_spikes,
        sales.sales_cube,
        sales.payment_mix_hourly,
        quality.dedupe_transactions,
        quality.order_id_reuse,
        quality.transaction_profile,
        products.top_products_per_minute,
        products.trending_products,
        products.product_price_bars,
        buyers.cohort_retention,
        buyers.active_buyers_daily,
        store.store_rollup,
        store.store_overcount_audit,
    ],
)
def test_partial_aggregation_precedes_first_shuffle(
    spark, awkward_dir, explained, report
):
    operators = get_plan_operators(explained(report(spark, awkward_dir)))
    # store_rollup needs SortAggregate: its max by count, then sales, can't be packed into a number.
    expected_aggregate = (
        "SortAggregate" if report is store.store_rollup else "HashAggregate"
    )
    assert operators[operators.index("Exchange") - 1] == expected_aggregate
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)


def run_order_id_reuse(spark, data_dir, order_ids):
    rows = with_message_metadata(purchase(order_id=order_id) for order_id in order_ids)
    write_table(data_dir, "transactions", rows, ARCHIVED_PURCHASE_SCHEMA)
    return quality.order_id_reuse(spark, str(data_dir))


def test_unskewed_order_ids_are_shuffled_and_sorted_once(spark, tmp_path, explained):
    operators = get_plan_operators(
        explained(run_order_id_reuse(spark, tmp_path, [*range(2_000)] * 2))
    )
    assert operators.count("Exchange") == operators.count("Sort") == 1
    assert not {"BroadcastExchange", "HashAggregate"} & set(operators)


def test_hot_order_id_is_aggregated_and_bypasses_sort(spark, tmp_path, explained):
    plan = explained(run_order_id_reuse(spark, tmp_path, [*range(4_000)] + [7] * 1_000))
    operators = get_plan_operators(plan)
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    aggregate_filter, sort_filter = re.findall(r"Condition : .*xxhash64.*", plan)
    assert "NOT" not in aggregate_filter and "NOT" in sort_filter


def test_range_scan_prunes_day_partitions(spark, awkward_dir, explained):
    df = store.store_range_scan(
        spark, awkward_dir, utc_datetime("2024-02-14"), utc_datetime("2024-02-15")
    )
    plan = explained(df)
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2024-02-14", plan)
    assert re.search(r"PushedFilters: .*LessThan\(order_date", plan)


@pytest.mark.parametrize(
    ("rows", "value", "join"),
    [
        (10, "'short'", "BroadcastHashJoin"),
        (10, "repeat('long', 500)", "SortMergeJoin"),
        (10, "map('key', array(struct(repeat('long', 500))))", "SortMergeJoin"),
        (1_000, "0", "SortMergeJoin"),
    ],
)
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, explained, rows, value, join
):
    lookup_df = spark.range(rows).withColumn("value", expr(value))
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "10000"}):
        assert join in get_plan_operators(
            explained(join_lookup(spark.range(100), lookup_df, ["id"]))
        )


def test_table_scan_does_not_shuffle(spark, shop_dir, explained):
    assert "Exchange" not in get_plan_operators(
        explained(inputs.raw_topic(spark, shop_dir).read())
    )
