"""Tests for quality metrics (against a pure Python reference), policies and rule ablations."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    physical_plan,
    prose,
    split_words,
    with_extra_columns,
)
from tillstream.llm import plans, quality
from tillstream.llm.__main__ import main
from tillstream.session import session_settings

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Each text is constructed to fail exactly one rule.
FAILING_TEXTS = {
    "too_few_words": prose(1, 19),
    "repeated_passages": f"{prose(2, 40)} {prose(2, 40)}".replace("\n", " "),
    "many_symbols": prose(3, 90).replace(" ", "# "),
    "repeated_lines": prose(4, 30).replace("\n", " ") + "\nMenu." * 6,
    "odd_word_length": prose(5, 400).replace(" ", ""),
    "few_letters": prose(6, 90).replace(" ", "123456 "),
    "shouting": prose(7, 90).upper(),
    "stuttering": re.sub(r"(\w+) ", r"\1 \1 ", prose(8, 90)),
    "few_sentences": prose(9, 90).replace(".", ""),
    "too_many_words": prose(10, 100_001),
}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return [
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_metrics_match_reference_for_repetitive_and_edge_case_texts(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a ", "b ", "#😀\n", "a\n", "\r\n", "\u00a0 "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(70))) for _ in range(300)]
    rows = [*enumerate([*texts, "w " * 8, "w " * 9]), *EDGE_CASE_ROWS]
    docs = with_extra_columns(
        documents(spark, rows), "n_words", "_record", "failed_bits"
    )
    metric_rows = quality.compute_quality_metrics(docs).collect()
    actual = [[row[name] for name in BASE_METRICS] for row in metric_rows]
    assert actual == [reference_metrics(row[1]) for row in rows]
    assert all(
        row.failed_bits & quality.RULE_BITS["too_few_words"]
        for row in metric_rows
        if not row.text
    )
    assert {row["_record"] for row in metric_rows} == {"mine"}


def test_each_rule_sets_its_own_bit(spark):
    docs = documents(spark, enumerate([*FAILING_TEXTS.values(), prose(0, 20)]))
    bitmasks = [
        row.failed_bits for row in quality.compute_quality_metrics(docs).collect()
    ]
    assert bitmasks == [quality.RULE_BITS[rule] for rule in FAILING_TEXTS] + [0]


def test_policies_and_ablations_require_only_stored_metrics(spark, tmp_path):
    texts = [
        FAILING_TEXTS["shouting"],
        FAILING_TEXTS["few_sentences"],
        "SHORT.",
        prose(0, 50),
        prose(1, 5),
    ]
    metrics_df = quality.write_quality_metrics(
        documents(spark, enumerate(texts)), str(tmp_path / "ledger")
    )
    assert "text" not in metrics_df.columns

    def get_passing_ids(policy):
        rows = quality.apply_policy(metrics_df, policy).collect()
        return sorted(row.doc_id for row in rows if row.kept)

    assert list(map(get_passing_ids, quality.POLICIES)) == [[0, 1, 3], [1, 3], [3]]
    violated_rules = (
        quality.apply_policy(metrics_df).filter("doc_id = 2").first().violated
    )
    assert violated_rules == ["too_few_words", "shouting"]
    ablations = {
        row[:2]: row[2:] for row in quality.compute_rule_ablation(metrics_df).collect()
    }
    assert len(ablations) == sum(len(policy.rules) for policy in quality.POLICIES)
    assert ablations[1, "too_few_words"] == (3, 230, 2, 6, 2, 6)
    assert ablations[2, "too_few_words"] == (2, 140, 2, 6, 1, 5)
    assert ablations[2, "shouting"] == (2, 140, 2, 91, 1, 90)


def test_cli_writes_ablations(spark, corpus_dir, corpus, tmp_path):
    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(["quality_ablations", corpus_dir, str(tmp_path / "costs")])
    ablations = (
        spark.read.parquet(str(tmp_path / "costs"))
        .filter("rule = 'too_few_words'")
        .collect()
    )
    short_doc_count = sum(len(split_words(doc["text"])) < 20 for doc in corpus)
    assert [row.failed_docs for row in ablations] == [short_doc_count] * len(
        quality.POLICIES
    )


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="rhymes"):
        quality.QualityPolicy(9, ("rhymes",))


def test_handles_empty_input(no_docs):
    metrics_df = quality.compute_quality_metrics(no_docs)
    assert (
        quality.apply_policy(metrics_df).collect()
        == quality.compute_rule_ablation(metrics_df).collect()
        == []
    )


def test_filtering_splits_text_once_without_python_udfs_or_shuffles(spark, corpus_dir):
    docs = plans.read_table(spark, corpus_dir, "documents")
    plan = physical_plan(
        quality.apply_policy(quality.compute_quality_metrics(docs)).filter("kept")
    )
    assert plan.count("split(") == 1 and not re.search("Python|Exchange", plan)


def test_corpus_quality_matches_reference_and_labels(spark, corpus_dir, corpus):
    rows_by_id = {
        row.doc_id: row for row in plans.quality_ledger(spark, corpus_dir).collect()
    }
    for doc in corpus:
        row, expected = rows_by_id[doc["doc_id"]], reference_metrics(doc["text"])
        assert [row[name] for name in BASE_METRICS] == expected
        assert row.base_failed == (
            expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        )
        assert not (row.base_failed and row.kept)
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    labeled_rows = [(rows_by_id[label["doc_id"]], label["quality"]) for label in labels]
    matches = [
        row.kept == bool(quality_label)
        for row, quality_label in labeled_rows
        if not row.base_failed
    ]
    assert sum(matches) >= 0.98 * len(matches)
