"""Tests for mined and listed URL rules against a pure Python reference. All URLs are synthetic."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import physical_plan, with_extra_columns
from tillstream.llm import plans
from tillstream.llm.url_rules import classify_urls, mine_rules


def make_labeled_urls(seed, count):
    """Yield (url, blocked) pairs with 3% label noise.

    Blocked URLs are on one specific host or combine two tokens that are individually benign.
    """
    rng = random.Random(seed)
    for i in range(count):
        host = rng.choice(["news", "shop", "wiki", "free", "free", "trap"])
        topic = rng.choice(["sport", "books", "prizes"])
        is_blocked = host == "trap" or (host, topic) == ("free", "prizes")
        yield f"https://{host}.test/{topic}/{seed}{i}", is_blocked != (
            rng.random() < 0.03
        )


def table(spark, rows):
    schema = pa.schema({"url": pa.string(), "blocked": pa.bool_()})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def brute_force_rules(examples):
    itemset_counts, rule_counts = Counter(), Counter()
    for url, is_blocked in examples:
        _, host, tld, *topics = re.findall("[a-z]+", url)
        tokens = [f"host:{host}", f"host:{tld}", *(f"path:{topic}" for topic in topics)]
        for itemset in (
            frozenset(c) for size in (1, 2, 3) for c in combinations(tokens, size)
        ):
            itemset_counts[itemset] += 1
            rule_counts[itemset, "block" if is_blocked else "allow"] += 1
    confidences = {
        rule: n / itemset_counts[rule[0]] for rule, n in rule_counts.items() if n >= 10
    }
    return {
        (tokens, verdict): confidence
        for (tokens, verdict), confidence in confidences.items()
        if confidence >= 0.8
        and not any(
            t < tokens and v == verdict and c >= confidence
            for (t, v), c in confidences.items()
        )
    }


@pytest.fixture(scope="module")
def mined(spark):
    examples = list(make_labeled_urls(1, 1_500))
    return mine_rules(
        table(spark, [*examples, *examples[:1] * 700, (None, True), ("a://b", None)])
    )


def test_mined_rules_match_brute_force(mined):
    rules = {
        (frozenset(row.tokens), row.verdict): row.confidence for row in mined.collect()
    }
    assert rules == brute_force_rules(make_labeled_urls(1, 1_500))
    assert (frozenset({"host:free", "path:prizes"}), "block") in rules


def test_classifies_unseen_urls_by_highest_confidence_matching_rule(spark, mined):
    classified_df = classify_urls(table(spark, make_labeled_urls(2, 400)), mined)
    rows = classified_df.collect()
    rules = brute_force_rules(make_labeled_urls(1, 1_500))
    assert "Python" not in physical_plan(classified_df)
    assert sum((row.verdict == "block") == row.blocked for row in rows) >= 0.94 * 400
    for row in rows:
        match_confidences = [
            c
            for (tokens, _), c in rules.items()
            if all(t[5:] in row.url for t in tokens)
        ]
        assert row.confidence == max(match_confidences, default=None)


def test_handles_listed_rules_and_edge_case_urls(spark, mined, without_broadcast):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://A.Example.ORG/es/x?q=/#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org?x=http://a.com/de/": ("example.org", "", None, "allow"),
        "http://É.com:80/de/\n": ("É.com:80", "/de/\n", None, "allow"),
        "://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://trap.com/fr/": ("trap.com", "/fr/", "com/fr/", "allow"),
        "http://trap.com/"
        + "it/" * 30_000: ("trap.com", "/" + "it/" * 30_000, None, "block"),
    }
    pages_df = with_extra_columns(
        table(spark, [(url,) for url in [*cases] * 2]), "rule", "_url", "tokens"
    )
    rows = classify_urls(pages_df, mined, plans.LISTED_RULES).collect()
    assert [(row["_url"], row.tokens) for row in rows] == [("mine", "mine")] * 2 * len(
        cases
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == cases


def test_long_frequent_urls_avoid_combinatorial_explosion(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    rules = mine_rules(
        table(spark, [(f"http://x/{path}/{n}", True) for n in range(50)])
    ).collect()
    assert len(rules) == 65 and all(len(rule.tokens) == 1 for rule in rules)


def test_mines_all_rules_from_urls_with_many_tokens(spark):
    """Tokens "a" and "z" jointly determine the label, but neither is predictive on its own."""
    rng, examples = random.Random(3), []
    for i in range(300):
        topics = rng.sample(string.ascii_lowercase, rng.randint(8, 18))
        is_blocked = ("a" in topics) == ("z" in topics)
        examples.append((f"https://long.test/{'/'.join(topics)}/{i}", is_blocked))
    rule_rows = mine_rules(table(spark, examples)).collect()
    rules = {(frozenset(row.tokens), row.verdict): row.confidence for row in rule_rows}
    assert rules == brute_force_rules(examples)
    assert rules[frozenset({"path:a", "path:z"}), "block"] == 1


def test_handles_empty_input(spark):
    empty_df = table(spark, [])
    rules_df = mine_rules(empty_df)
    assert rules_df.collect() == classify_urls(empty_df, rules_df).collect() == []


def test_every_page_gets_one_verdict(spark, corpus_dir):
    rows = plans.url_verdicts(spark, corpus_dir).collect()
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in plans.LISTED_RULES
    }
    page_count = plans.read_table(spark, corpus_dir, "pages").count()
    assert len({row.page_id for row in rows}) == len(rows) == page_count
    assert {(row.rule, row.verdict) for row in rows if row.rule} == set(
        verdict_by_rule.items()
    )
