"""Document quality rules, with failures stored as a bitmask in a metrics table.

Scanning the text is the only expensive step, so it happens once: the metrics table stores each
document's metrics and one bit per failed rule. A policy is a mask over those bits, so applying
another policy or running a rule ablation reads only one or two columns and no text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillstream.functions.names import named
from tillstream.llm.columns import WORD, bind, text_or_empty, with_struct_fields, words
from tillstream.sources.files import save_table

WINDOW_WORDS = 8

# Rule name -> failure condition. Order determines each rule's stored bit, so append new rules.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "few_letters": "2 * n_letters < word_chars",
    "shouting": "2 * n_capitals > n_letters",
    "stuttering": "4 * n_stutters > n_words",
    "few_sentences": "8 * n_sentence_lines < n_lines",
    "too_many_words": "n_words > 100000",
}
RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.rules) - set(RULES)):
            raise ValueError(f"unknown rules: {', '.join(unknown)}")

    def violations(self) -> Column:
        """Return ``failed_bits`` masked to the rules in this policy."""
        return col("failed_bits").bitwiseAND(
            sum(RULE_BITS[rule] for rule in set(self.rules))
        )


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_passages"))
STANDARD = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
        "stuttering",
    ),
)
STRICT = QualityPolicy(3, (*STANDARD.rules, "few_sentences", "too_many_words"))
POLICIES = (BASE_POLICY, STANDARD, STRICT)


def compute_quality_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add quality metrics over each document's full text and ``failed_bits``, without a shuffle.

    * ``n_words``, ``word_chars``: words split on ASCII whitespace, and their total code points.
    * ``n_symbols``, ``n_letters``, ``n_capitals``: characters in ``#*$%&|<>``, letters including
      combining marks, and uppercase letters.
    * ``n_lines``, ``n_dup_lines``, ``n_sentence_lines``: non-blank lines, duplicates of an earlier
      line, and lines with sentence-ending punctuation.
    * ``n_repeat_words``: words covered by any 8-gram that occurs more than once in the text.
    * ``n_stutters``: words equal to the previous word.

    Null or empty text has 0 for every metric and fails ``too_few_words``. All rows are preserved,
    including duplicates. Existing columns with the same names as the outputs are overwritten.
    """
    text = text_or_empty(text_col)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    metrics = bind(
        words(text), lambda ws: bind(lines, lambda ls: _text_metrics(text, ws, ls))
    )
    bits = [
        when(expr(condition), RULE_BITS[rule]).otherwise(0)
        for rule, condition in RULES.items()
    ]
    return with_struct_fields(docs, metrics).withColumn(
        "failed_bits", sum(bits, lit(0).cast("long"))
    )


def write_quality_metrics(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write each row's ID, metrics and failure bitmask to a new directory and return the table."""
    metrics = compute_quality_metrics(
        docs.select(named(id_col), named(text_col)), text_col
    ).drop(text_col)
    return save_table(metrics, path)


def apply_policy(metrics: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add ``kept``, the ``violated`` rule names and ``policy_version`` to a metrics table."""
    violated = [
        when(_has_bit(policy.violations(), bit), rule)
        for rule, bit in RULE_BITS.items()
    ]
    return metrics.withColumns(
        {
            "kept": policy.violations() == 0,
            "violated": array_compact(array(*violated)),
            "policy_version": lit(policy.version),
        }
    )


def compute_rule_ablation(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Count the documents and words filtered out by each rule of each policy.

    ``failed_docs`` and ``failed_words`` cover documents that fail the rule. ``regained_docs`` and
    ``regained_words`` cover those that fail no other rule in the policy, so dropping the rule would
    add them to ``kept_docs`` and ``kept_words``. Only one row per distinct bitmask is shuffled.
    Empty input returns no rows.
    """
    bitmask_counts = metrics.groupBy("failed_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_flags = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            (policy.violations() == 0).alias("kept"),
            _has_bit(policy.violations(), RULE_BITS[rule]).alias("failed"),
            (policy.violations() == RULE_BITS[rule]).alias("regained"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    totals = [
        F.sum(when(col(outcome), col(unit)).otherwise(0)).alias(f"{outcome}_{unit}")
        for outcome in ("kept", "failed", "regained")
        for unit in ("docs", "words")
    ]
    outcomes = bitmask_counts.select("docs", "words", inline(array(*rule_flags)))
    return outcomes.groupBy("policy_version", "rule").agg(*totals)


def _has_bit(bitmask: Column, bit: int) -> Column:
    return bitmask.bitwiseAND(bit) != 0


def _text_metrics(text: Column, tokens: Column, lines: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    word_chars = length(concat_ws("", tokens))
    sentence_lines = F.filter(
        lines, lambda line: rtrim(line).substr(-2, 2).rlike('[.!?"”»。]')
    )
    metrics = {
        "n_words": size(tokens),
        "word_chars": word_chars,
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_letters": word_chars - count_matches(r"[^\p{L}\s\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_lines": size(lines),
        "n_sentence_lines": size(sentence_lines),
        "n_stutters": size(
            F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
        ),
    }
    return struct(*[value.cast("long").alias(name) for name, value in metrics.items()])


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have none, so a cheap hash check runs first to avoid sorting their n-grams.
    """
    num_ngrams = size(tokens) - (WINDOW_WORDS - 1)
    starts = sequence(lit(1), num_ngrams)

    def ngram_at(start: Column) -> Column:
        return concat_ws(" ", F.slice(tokens, start, WINDOW_WORDS))

    sorted_ngrams = sort_array(
        transform(
            starts, lambda i: struct(ngram_at(i).alias("wording"), i.alias("start"))
        )
    )
    return (
        when(num_ngrams < 2, 0)
        .when(size(array_distinct(_ngram_hashes(tokens))) == size(tokens), 0)
        .otherwise(
            bind(bind(sorted_ngrams, _repeated_ngram_starts), _count_covered_words)
        )
    )


def _ngram_hashes(tokens: Column, width: int = WINDOW_WORDS) -> Column:
    """Hash the n-gram starting at each word by recursively combining the hashes of its halves."""
    if width == 1:
        return tokens

    def combine_halves(halves: Column) -> Column:
        second_halves = F.slice(halves, width // 2 + 1, size(halves))
        return zip_with(
            halves, second_halves, lambda first, second: xxhash64(first, second)
        )

    return bind(_ngram_hashes(tokens, width // 2), combine_halves)


def _repeated_ngram_starts(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        return ngram["wording"].isin(
            *[get(ordered, i + offset)["wording"] for offset in (-1, 1)]
        )

    return sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once."""
    lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS))
    )
    return aggregate(lengths, lit(0), lambda acc, x: acc + x)
