"""URL filtering with association rules, using built-in Spark functions.

Each URL is a basket of tokens. FP-growth finds frequent itemsets among labelled URLs, and those
that predict a label with enough confidence become rules. As in associative classification
(Liu, Hsu and Ma, 1998), the highest-confidence matching rule determines the verdict.
Rules are looked up through an inverted index keyed only on each rule's rarest token.
Manual host and path rules take precedence over all mined rules.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    forall,
    get,
    getbit,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillstream.functions.names import named, unique_column_name
from tillstream.llm.columns import (
    bind,
    text_or_empty,
    url_host,
    url_path,
    url_query,
    with_struct_fields,
)
from tillstream.scaling.joins import join_lookup
from tillstream.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_BLOCK_TOKENS = 3


class ListedRule(NamedTuple):
    """A manual rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct word tokens, each prefixed with the name of its URL component."""
    parts = {"host": url_host(url), "path": url_path(url), "query": url_query(url)}

    def tokenize_part(name: str) -> Column:
        words = regexp_extract_all(lower(parts[name]), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    return array_distinct(concat(*map(tokenize_part, parts)))


def mine_rules(
    examples: DataFrame,
    url_col: str = "url",
    blocked_col: str = "blocked",
    min_support: float = 0.001,
    min_examples: int = 10,
    min_confidence: float = 0.8,
    max_tokens: int = 3,
) -> DataFrame:
    """Mine rules with ``tokens``, index ``key``, ``verdict``, ``confidence`` and ``support``.

    Returns every rule of up to ``max_tokens`` tokens that meets ``min_support``, ``min_examples``
    and ``min_confidence``, and has higher confidence than any rule with the same verdict and a
    proper subset of its tokens. All tokens are considered, regardless of URL length.

    Examples are deduplicated by URL and label, and rows with a null in either are dropped. Empty
    input produces no rules. The result is materialized.
    """
    if max_tokens < 1:
        raise ValueError("a rule needs a token")
    labelled = examples.select(named(url_col), named(blocked_col).cast("boolean"))
    label = when(col("bad"), BLOCK).otherwise(ALLOW).alias("label")
    labelled = materialize(
        labelled.toDF("url", "bad").dropna().select("url", label).distinct()
    )
    num_examples = max(labelled.count(), 1)
    min_count = max(min_support * num_examples, min_examples)

    url_tokens = labelled.select(
        "url", "label", explode(tokenize_url(col("url"))).alias("token")
    )
    is_pure = count_if(col("label") == BLOCK).isin(0, count("*"))
    token_stats = url_tokens.groupBy("token").agg(
        count("*").alias("seen"), is_pure.alias("pure")
    )
    token_stats = materialize(token_stats.filter(col("seen") >= min_count))
    baskets = materialize(_baskets(join_lookup(url_tokens, token_stats, ["token"])))

    candidates = _mine_frequent_itemsets(
        materialize(_build_transactions(baskets, max_tokens)), min_count, max_tokens
    )
    rule_tokens = join_lookup(
        candidates.withColumn("token", explode("tokens")), token_stats, ["token"]
    )
    rarest_token = F.min(struct("seen", "token"))["token"].alias("key")
    rules = _with_confidence(
        materialize(rule_tokens.groupBy("tokens", "verdict").agg(rarest_token)), baskets
    )
    rules = rules.filter(
        (col("right") >= min_count) & (col("confidence") >= min_confidence)
    )
    rules = materialize(
        rules.withColumn("support", col("right") / num_examples).drop("right")
    )
    return materialize(_prune_redundant_rules(rules))


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    listed_rules: Sequence[ListedRule] = (),
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, ``verdict`` and matching rules.

    ``rule`` is the longest matching listed rule (the first on ties) and takes precedence. Next is
    ``mined_rule``, the tokens of the best matching mined rule, ranked by ``confidence``, then
    support, then block over allow. If neither matches, the verdict is ``default``.

    A null URL, or one without ``://``, gets an empty host and path and the default verdict. All
    rows are preserved, each distinct URL is matched once, and existing columns with the same names
    as the new ones are overwritten.
    """
    join_key = unique_column_name(pages, "url")
    rule_col = unique_column_name(pages, "best")
    distinct_urls = pages.select(text_or_empty(url_col).alias("url")).distinct()
    baskets = distinct_urls.withColumn("tokens", tokenize_url(col("url")))
    matches = _match_rules(baskets, mined_rules, "confidence", "support", "verdict")
    best_rules = materialize(
        matches.groupBy("url").agg(F.max("rule").alias("rule"))
    ).toDF(join_key, rule_col)
    joined = join_lookup(
        pages.withColumn(join_key, text_or_empty(url_col)),
        best_rules,
        [join_key],
        "left",
    )

    def resolve_verdict(parts: Column) -> Column:
        rule = _longest_listed_match(parts["host"], parts["path"], listed_rules)
        return struct(
            parts["host"].alias("host"),
            parts["path"].alias("path"),
            rule["name"].alias("rule"),
            coalesce(rule["verdict"], col(rule_col)["verdict"], lit(default)).alias(
                "verdict"
            ),
            col(rule_col)["tokens"].alias("mined_rule"),
            col(rule_col)["confidence"].alias("confidence"),
        )

    parts = struct(
        url_host(col(join_key)).alias("host"), url_path(col(join_key)).alias("path")
    )
    return with_struct_fields(joined, bind(parts, resolve_verdict)).drop(
        join_key, rule_col
    )


def _baskets(url_tokens: DataFrame) -> DataFrame:
    """Group each example's frequent ``tokens`` into baskets with its ``label``.

    A pure token (one that always has the same label) is already a rule with maximum confidence, so
    it goes in a singleton basket.
    """
    pure_baskets = url_tokens.filter("pure").select(
        array("token").alias("tokens"), "label"
    )
    sorted_tokens = sort_array(collect_list("token")).alias("tokens")
    mixed_baskets = (
        url_tokens.filter("NOT pure").groupBy("url", "label").agg(sorted_tokens)
    )
    return mixed_baskets.select("tokens", "label").union(pure_baskets)


def _build_transactions(baskets: DataFrame, max_tokens: int) -> DataFrame:
    """Build ``items`` from a basket's label and each combination of ``max_tokens`` token blocks.

    A typical URL yields one transaction. A long URL has too many subsets to enumerate, but every
    subset that could become a rule is contained in at least one of its transactions.
    """
    num_blocks = greatest(
        ceil(size("tokens") / _BLOCK_TOKENS).cast("int"), lit(max_tokens)
    )
    transactions = baskets.withColumns({"items": array("label"), "block": lit(-1)})
    for remaining in range(max_tokens, 0, -1):
        next_blocks = sequence(col("block") + 1, num_blocks - remaining)
        transactions = transactions.withColumn("block", explode(next_blocks))
        block = F.slice("tokens", col("block") * _BLOCK_TOKENS + 1, _BLOCK_TOKENS)
        transactions = transactions.withColumn("items", concat("items", block))
    return transactions.select("items")


def _mine_frequent_itemsets(
    transactions: DataFrame, min_count: float, max_tokens: int
) -> DataFrame:
    """Find sets of ``tokens`` that co-occur with a ``verdict`` at least ``min_count`` times."""
    fp_growth = FPGrowth(
        minSupport=min(max(min_count - 0.5, 0) / max(transactions.count(), 1), 1.0),
        numPartitions=int(
            transactions.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ),
    )
    labels = lit([ALLOW, BLOCK])
    itemsets = fp_growth.fit(transactions).freqItemsets.select(
        sort_array(array_except("items", labels)).alias("tokens"),
        get(array_intersect("items", labels), 0).alias("verdict"),
    )
    return materialize(itemsets.dropna().filter(size("tokens").between(1, max_tokens)))


def _with_confidence(rules: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add each rule's support count (``right``) and ``confidence``, counting each example once."""
    matches = _match_rules(baskets.groupBy("tokens", "label").count(), rules, "verdict")
    support_count = F.sum(when(col("label") == col("rule.verdict"), col("count")))
    return matches.groupBy("rule.tokens", "rule.verdict", "key").agg(
        support_count.alias("right"),
        (support_count / F.sum("count")).alias("confidence"),
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose confidence does not exceed a more general rule's for the same verdict.

    The proper subsets of each rule's tokens are enumerated with bit masks.
    """
    masks = explode(expr("sequence(1, shiftleft(1, size(tokens)) - 2)"))
    subset = F.filter("tokens", lambda _, i: getbit("mask", i) == 1)
    subsets = (
        rules.filter(size("tokens") > 1)
        .withColumn("mask", masks)
        .withColumn("part", subset)
    )
    subrules = rules.selectExpr("tokens AS part", "verdict", "confidence AS rival")
    redundant = join_lookup(subsets, subrules, ["part", "verdict"]).filter(
        "rival >= confidence"
    )
    return rules.join(
        redundant.select("tokens", "verdict"), ["tokens", "verdict"], "anti"
    )


def _match_rules(baskets: DataFrame, rules: DataFrame, *fields: str) -> DataFrame:
    """Join baskets to each ``rule`` (``fields`` plus ``tokens``) whose tokens they contain."""
    index = rules.select("key", struct(*fields, "tokens").alias("rule"))
    candidates = join_lookup(
        baskets.withColumn("key", explode("tokens")), index, ["key"]
    )
    return candidates.filter(
        forall("rule.tokens", lambda token: array_contains("tokens", token))
    )


def _longest_listed_match(
    host: Column, path: Column, listed_rules: Sequence[ListedRule]
) -> Column:
    cases = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(listed_rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))
