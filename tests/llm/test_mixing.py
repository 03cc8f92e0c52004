"""Tests for curriculum mixing: source targets, sampling and training positions."""

from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words, with_extra_columns
from tillstream.llm import plans
from tillstream.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    round_robin_schedule,
    with_stored_order,
)


def schedule(spark, **curves):
    rows = [
        (source, [float(weight) for weight in curve])
        for source, curve in curves.items()
    ]
    return spark.createDataFrame(rows, "source string, weights array<double>").coalesce(
        1
    )


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = {source: i % 3 + 1 for i, source in enumerate(sources)}, {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining_budget * weights[name] / sum(weights.values())
            for name in weights
        }
        capped = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_valid_mix_plan(plan, rows):
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, _, source in rows
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
        assert row.taken == len(row.positions) * row.size <= 3 * row.size
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        deviation = abs(sum(row.taken for row in source_rows) - target)
        assert deviation <= max(row.size for row in source_rows) / 2 + 1e-6


def test_corpus_mix_meets_targets(spark, corpus_dir, corpus):
    rows = [(doc["doc_id"], doc["text"], None, doc["source"]) for doc in corpus]
    assert_valid_mix_plan(plans.curriculum_mix(spark, corpus_dir).collect(), rows)


def test_handles_edge_case_rows_and_exhausted_sources(spark, without_broadcast):
    rows = [*EDGE_CASE_ROWS, (20, None, None, "mute")]
    rows += [(30 + n, "w " * n, None, "Z") for n in range(99)]
    docs = with_extra_columns(
        documents(spark, rows), "size", "target", "document", "rank"
    )
    schedule_df = round_robin_schedule(docs, plans.CURRICULUM)
    plan = plan_mix(docs, schedule_df).collect()
    assert_valid_mix_plan(plan, rows)
    assert plan_mix(docs.repartition(5), schedule_df).collect() == plan


def test_each_training_phase_follows_schedule(spark):
    rows = [
        (n, "a b c d", None, ("early", "late", "unlisted")[n % 3]) for n in range(600)
    ]
    docs = with_extra_columns(
        documents(spark, rows), "position", "_document", "positions"
    )
    schedule_df = schedule(spark, early=[1, 0, 0], late=[0, 1, 1], absent=[5, 5, 5])
    mixed_rows = mix_documents(docs, schedule_df, MixConfig(budget=2 / 3)).collect()

    quarters = [
        Counter(row.source for row in mixed_rows[i : i + 100])
        for i in range(0, 400, 100)
    ]
    assert (
        quarters
        == [{"early": 75, "late": 25}, {"early": 25, "late": 75}] + [{"late": 100}] * 2
    )
    assert [(row["_document"], row.positions) for row in mixed_rows] == [
        ("mine", "mine")
    ] * 400
    assert all(abs(row.position - (4 * i + 2)) <= 4 for i, row in enumerate(mixed_rows))
    assert [row.epoch for row in mixed_rows if row.source == "late"] == [0] * 200 + [
        1
    ] * 100


def test_stored_order_is_preserved_after_parquet_round_trip(spark, tmp_path):
    df = spark.range(0, 90, 1, 3).withColumn("_file", expr("sequence(0, id * id)"))
    df.write.parquet(str(tmp_path / "mix"))
    for source_df in (spark.read.parquet(str(tmp_path / "mix")), df):
        numbered_df = with_stored_order(source_df)
        assert numbered_df.columns == ["id", "_file", "sequence_no"]
        assert numbered_df.filter("id = sequence_no").count() == 90


def test_stored_order_sorts_large_part_numbers_numerically(spark, tmp_path):
    file_ids = [(9, 0), (20_000, 999), (20_000, 1_000), (99_999, 0), (100_000, 0)]
    for i, (task_id, file_index) in enumerate(file_ids):
        name = f"part-{task_id:05}-c0de-c{file_index:03}.snappy.parquet"
        pq.write_table(pa.table({"id": [2 * i, 2 * i + 1]}), tmp_path / name)
    numbered_df = with_stored_order(spark.read.parquet(str(tmp_path)))
    assert sorted(map(tuple, numbered_df.collect())) == [(n, n) for n in range(10)]


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = documents(spark, [(1, "a b", None, "x"), (2, "c", None, "y")])
    plan = plan_mix(
        docs, schedule(spark, x=[1, 1], y=[9, 9]), MixConfig(budget=10, max_epochs=2)
    )
    assert sorted((row.doc_id, row.taken) for row in plan.collect()) == [(1, 4), (2, 2)]


@pytest.mark.parametrize(
    "curves", [{"a": [1]}, {"a": [1, -1]}, {"a": [1, 1], "b": [1, 1, 1]}]
)
def test_rejects_invalid_schedules(spark, no_docs, curves):
    with pytest.raises(ValueError, match="schedule"):
        plan_mix(no_docs, schedule(spark, **curves))


def test_handles_empty_input(no_docs):
    assert (
        mix_documents(
            no_docs, round_robin_schedule(no_docs, plans.CURRICULUM)
        ).collect()
        == []
    )
