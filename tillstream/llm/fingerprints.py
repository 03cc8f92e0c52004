"""I-Match fingerprints with lexicon randomization, using only built-in Spark functions.

The lexicon contains terms with mid-range inverse document frequency (IDF): common words do not
distinguish documents, and rare ones are mostly typos, dates and IDs. Each text is reduced to its
sorted, distinct lexicon terms, so word order and out-of-lexicon words do not affect its fingerprint
(Chowdhury et al., 2002). A single hash would change whenever any of those terms did, so one hash is
computed for each of several random subsets of the lexicon (Kołcz et al., 2004).

The subsets are disjoint, so each term affects only one hash. Their sizes grow geometrically, so
texts of any length have some subsets with only a few terms, which are robust to larger edits.

To keep heavily duplicated texts from inflating document frequencies, frequencies are computed over
distinct texts and each near-duplicate cluster counts as one text. Clusters are detected from
bottom-k sketches, which hold the smallest hashes of each text's three-term shingles.

Terms are encoded as 24-bit hashes, so the lexicon is a 2 MiB bitmap regardless of corpus size.
Once it is built, fingerprinting requires no shuffle.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    get,
    getbit,
    inline,
    least,
    lit,
    log,
    log1p,
    lower,
    lpad,
    md5,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.functions.names import unique_column_name
from tillstream.llm.columns import bind, text_or_empty
from tillstream.scaling.joins import join_lookup
from tillstream.sources.files import save_table
from tillstream.sources.scratch import materialize, create_scratch_folder, scratch_scope

TERM_CODES = 1 << 24
# Selects terms with a document frequency between 1 in 5,000 and 1 in 10.
IDF_BAND = (math.log(10), math.log(5_000))
# Size ratio of the last subset to the first.
SUBSET_SPREAD = 1_000
# Entry layout in hex digits: two for the subset index, one for the term count, seven for the hash.
_ENTRY_DIGITS = 10
_HASH_BITS = 28
# Replaces the first three digits in the fingerprint of a text with no terms.
_WHOLE_TEXT_PREFIX = "==1"
_SKETCH_SHINGLES = 16
# A shingle is frequent if it appears in more than this fraction of sketches. A text belongs to a
# cluster if at least half the shingles in its sketch are frequent.
_CLUSTER_FRACTION = 0.01


class Lexicon(NamedTuple):
    """A single-row table with a ``bitmap`` of term codes, and the seed used to hash the terms."""

    table: DataFrame
    seed: int


def build_lexicon(
    docs: DataFrame,
    text_col: str = "text",
    idf_band: tuple[float, float] = IDF_BAND,
    seed: int = 0,
) -> Lexicon:
    """Build a lexicon of terms whose IDF, ``ln(num_docs / doc_freq)``, is within ``idf_band``.

    Terms are lowercased alphanumeric tokens. Exact duplicates count once, and null is treated as
    an empty string. A near-duplicate cluster counts as one document containing the terms of all
    its members. Empty input produces an empty lexicon. Changing the seed changes the subsets.
    """
    path = f"{create_scratch_folder(docs.sparkSession, 'lexicon')}/rows"
    with scratch_scope():
        texts = _with_cluster(materialize(_sketch_distinct_texts(docs, text_col, seed)))
        unclustered = texts.filter("crowd IS NULL")
        clustered = texts.filter("crowd IS NOT NULL")
        code = explode("codes").alias("code")
        codes = unclustered.select(code).union(
            clustered.select("crowd", code).distinct().select("code")
        )
        [num_docs] = texts.selectExpr(
            "count_if(crowd IS NULL) + count(DISTINCT crowd)"
        ).first()
        idf = log(lit(num_docs) / col("count"))
        lexicon_codes = codes.groupBy("code").count().filter(idf.between(*idf_band))
        masks = lexicon_codes.selectExpr(
            "code DIV 64 AS place", "shiftleft(1L, code % 64) AS bits"
        )
        zeros = docs.sparkSession.range(TERM_CODES // 64).selectExpr(
            "id AS place", "0L AS bits"
        )
        bitmap_words = (
            masks.union(zeros).groupBy("place").agg(bit_or("bits").alias("bits"))
        )
        bitmap = sort_array(collect_list(struct("place", "bits")))["bits"]
        return Lexicon(save_table(bitmap_words.agg(bitmap.alias("bitmap")), path), seed)


def with_fingerprint(
    docs: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    output_col: str = "fingerprint",
    num_subsets: int = 64,
    min_terms: int = 5,
) -> DataFrame:
    """Add or replace ``output_col`` with the fingerprint of each document's full text.

    A fingerprint has one hash entry for each subset that contains a term from the text. Texts with
    fewer than ``min_terms`` lexicon terms fall back to all their terms to avoid false matches.
    The raw text is hashed only if it has no terms at all. Null is treated as an empty string.
    Identical texts get identical fingerprints, and no rows are dropped.
    """
    if not 1 <= num_subsets <= 256:
        raise ValueError("there must be 1 to 256 subsets")
    text = text_or_empty(text_col)
    bitmap_col = unique_column_name(docs, "bitmap")

    def in_lexicon(code: Column) -> Column:
        return getbit(get(bitmap_col, shiftright(code, 6)), code.bitwiseAND(63)) == 1

    def select_terms(codes: Column) -> Column:
        return bind(
            F.filter(codes, in_lexicon),
            lambda matched: when(size(matched) >= max(min_terms, 1), matched).otherwise(
                codes
            ),
        )

    def build_fingerprint(codes: Column) -> Column:
        subset_ids = transform(codes, lambda code: _subset_index(code, num_subsets))
        hashes = bind(subset_ids, lambda ids: _subset_hashes(codes, ids))
        full_text_hash = concat(lit(_WHOLE_TEXT_PREFIX), md5(text))
        return when(size(codes) > 0, hashes).otherwise(full_text_hash)

    terms = sort_array(
        bind(array_distinct(_term_codes(text, lexicon.seed)), select_terms)
    )
    # The bitmap is referenced only once, so Spark inlines it instead of copying it into each row.
    with_bitmap = docs.withColumn(bitmap_col, lexicon.table.scalar())
    return with_bitmap.withColumn(output_col, bind(terms, build_fingerprint)).drop(
        bitmap_col
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the weighted Dice similarity of two fingerprints' entries, from 0 to 1.

    Entries with many terms change under almost any edit, so each entry is weighted by the inverse
    of its term count. Editing a given fraction of a text then has a similar effect at any length.
    """

    def sum_weights(entries: Column) -> Column:
        counts = transform(
            entries, lambda entry: conv(entry.substr(3, 1), 16, 10).cast("int")
        )
        return aggregate(counts, lit(0.0), lambda acc, count: acc + 1 / count)

    left = split(first, " ")
    right = split(second, " ")
    return (
        2
        * sum_weights(array_intersect(left, right))
        / (sum_weights(left) + sum_weights(right))
    )


def _sketch_distinct_texts(docs: DataFrame, text_col: str, seed: int) -> DataFrame:
    """Return the distinct term ``codes`` and bottom-k ``sketch`` of each distinct text."""

    def summarize(codes: Column) -> Column:
        def hash_shingle(code: Column, i: Column) -> Column:
            return xxhash64(code, get(codes, i + 1), get(codes, i + 2))

        shingles = sort_array(array_distinct(transform(codes, hash_shingle)))
        sketch = F.slice(shingles, 1, _SKETCH_SHINGLES)
        return struct(array_distinct(codes).alias("codes"), sketch.alias("sketch"))

    text = text_or_empty(text_col)
    summaries = inline(transform(array(_term_codes(text, seed)), summarize))
    return (
        docs.select(xxhash64(text).alias("content"), summaries)
        .distinct()
        .drop("content")
    )


def _with_cluster(texts: DataFrame) -> DataFrame:
    """Add the near-duplicate cluster ID as ``crowd``, or null for unclustered texts.

    A cluster is identified by the smallest shingle hash that its members share.
    """
    doc_freqs = (
        texts.select(explode("sketch").alias("phrase")).groupBy("phrase").count()
    )
    # At most ``_SKETCH_SHINGLES / _CLUSTER_FRACTION`` rows are collected, for any corpus size.
    frequent = doc_freqs.filter(
        col("count") > max(_CLUSTER_FRACTION * texts.count(), 1)
    )
    shingles = [row.phrase for row in frequent.collect()]
    shared = F.filter("sketch", lambda shingle: shingle.isin(shingles))
    is_member = 2 * size(shared) >= size("sketch")
    keyed = texts.withColumn("phrase", when(is_member, get(shared, 0)))
    # If an edit removed a member's first shingle, the next one still maps it to its cluster.
    pairs = keyed.filter(is_member).select(
        col("phrase").alias("first"), explode(shared)
    )
    clusters = (
        pairs.toDF("first", "phrase")
        .groupBy("phrase")
        .agg(F.min("first").alias("crowd"))
    )
    return join_lookup(
        keyed, materialize(clusters), ["phrase"], "left", lookup_rows=len(shingles)
    )


def _term_codes(text: Column, seed: int) -> Column:
    def hash_term(term: Column) -> Column:
        return xxhash64(term, lit(seed)).bitwiseAND(TERM_CODES - 1).cast("int")

    terms = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    return transform(terms, hash_term)


def _subset_index(code: Column, num_subsets: int) -> Column:
    """Map a term code to its subset. Codes are hashes, so each range is a random lexicon subset."""
    log_scaled = log1p(code * ((SUBSET_SPREAD - 1) / TERM_CODES))
    return (log_scaled * (num_subsets / math.log(SUBSET_SPREAD))).cast("int")


def _subset_hashes(codes: Column, subset_ids: Column) -> Column:
    """Hash each run of sorted codes that belongs to the same subset."""
    indices = sequence(lit(0), size(codes) - 1)
    run_starts = F.filter(
        indices, lambda i: ~get(subset_ids, i).eqNullSafe(get(subset_ids, i - 1))
    )

    def encode_entries(starts: Column) -> Column:
        def encode_entry(start: Column, run_idx: Column) -> Column:
            length = coalesce(get(starts, run_idx + 1), size(codes)) - start
            prefix = get(subset_ids, start).cast("long") * 16 + least(length, lit(15))
            digest = xxhash64(F.slice(codes, start + 1, length)).bitwiseAND(
                2**_HASH_BITS - 1
            )
            return lpad(
                F.hex(shiftleft(prefix, _HASH_BITS) + digest), _ENTRY_DIGITS, "0"
            )

        return array_join(transform(starts, encode_entry), " ")

    return bind(run_starts, encode_entries)
