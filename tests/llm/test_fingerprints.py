"""Tests for I-Match fingerprints: parity with a Python reference and sensitivity to edits."""

import hashlib
import math
import re
import struct
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    physical_plan,
    prose,
    with_extra_columns,
)
from tillstream.llm import fingerprints, plans
from tillstream.llm.fingerprints import (
    build_lexicon,
    fingerprint_similarity,
    with_fingerprint,
)


def spark_hash(*values: bytes) -> int:
    state = 42
    for value in values:
        state = xxh64_intdigest(value, state)
    return state


def reference_term_codes(text):
    terms = re.findall(r"(?:[^\W_]|[̀-ͯ])+", text.lower())
    return {
        spark_hash(term.encode(), bytes(4)) % fingerprints.TERM_CODES for term in terms
    }


def subset_of(code):
    spread = fingerprints.SUBSET_SPREAD
    return int(64 * math.log(1 + code * (spread - 1) / fingerprints.TERM_CODES, spread))


def entry(subset, codes):
    digest = spark_hash(*(struct.pack("<i", code) for code in codes)) % 2**28
    return f"{subset:02X}{min(len(codes), 15):X}{digest:07X}"


def reference_fingerprint(text, lexicon):
    known_codes = reference_term_codes(text) & lexicon
    codes = sorted(known_codes if len(known_codes) >= 5 else reference_term_codes(text))
    entries = [
        entry(subset, list(group)) for subset, group in groupby(codes, subset_of)
    ]
    return " ".join(entries) or "==1" + hashlib.md5(text.encode()).hexdigest()


def similarity_to_first(spark, texts, lexicon):
    fingerprints_df = with_fingerprint(documents(spark, enumerate(texts)), lexicon)
    scores_df = fingerprints_df.select(
        fingerprint_similarity(
            col("fingerprint"), lit(fingerprints_df.first().fingerprint)
        )
    )
    return [row[0] for row in scores_df.collect()[1:]]


def test_fingerprints_hash_sorted_terms_within_idf_band(spark, corpus_dir, corpus):
    result = plans.document_fingerprints(spark, corpus_dir)
    assert not re.search("Python|Exchange|AS _bitmap", physical_plan(result))

    texts = {doc["text"] for doc in corpus}
    doc_frequencies = Counter(
        code for text in texts for code in reference_term_codes(text)
    )
    lexicon = {
        code
        for code, count in doc_frequencies.items()
        if 10 <= len(texts) / count <= 5_000
    }
    actual = dict(result.collect())
    for doc in corpus:
        assert actual[doc["doc_id"]] == reference_fingerprint(doc["text"], lexicon)


def test_similarity_decreases_with_edit_size(spark):
    texts = [f"{prose(seed, 300)} everywhere" for seed in range(80)]
    lexicon = build_lexicon(documents(spark, enumerate(texts)))
    words = texts[0].split()[:-1]
    variants = [
        texts[0],
        " ".join(reversed(words)).upper() + " unheard-of",
        " ".join(words[:-10]),
        " ".join(words[:225] + texts[1].split()[:75]),
        texts[2],
    ]
    fingerprints_df = with_fingerprint(documents(spark, enumerate(variants)), lexicon)
    scores_df = fingerprints_df.select(
        fingerprint_similarity(
            col("fingerprint"), lit(fingerprints_df.first().fingerprint)
        )
    )
    identical, reordered, truncated, quarter_replaced, unrelated = (
        row[0] for row in scores_df.collect()
    )
    assert 1 == identical == reordered > truncated > quarter_replaced > 0.3 > unrelated


@pytest.mark.parametrize("exact, near", [(100, 0), (50, 50), (0, 100), (0, 1_800)])
def test_heavily_duplicated_text_stays_similar_to_near_duplicates(spark, exact, near):
    original, *other_texts = (prose(seed, 300) for seed in range(201))
    texts = (
        other_texts
        + [original] * exact
        + [replace_words(original, seed, 1 + seed % 6) for seed in range(near)]
    )
    lexicon = build_lexicon(documents(spark, enumerate(texts)))
    spliced = " ".join(original.split()[:225] + other_texts[0].split()[:75])
    variants = [
        original,
        original.upper(),
        replace_words(original, 0, 1),
        spliced,
        other_texts[1],
    ]
    uppercased, one_word_replaced, quarter_replaced, unrelated = similarity_to_first(
        spark, variants, lexicon
    )
    assert (
        1 == uppercased >= one_word_replaced > 0.8 > quarter_replaced > 0.3 > unrelated
    )

    doc_frequencies = Counter(
        code for text in [original, *other_texts] for code in reference_term_codes(text)
    )
    lexicon_after_dedup = {
        code for code, count in doc_frequencies.items() if 201 / count >= 10
    }
    [row] = with_fingerprint(documents(spark, [(0, original)]), lexicon).collect()
    assert row.fingerprint == reference_fingerprint(original, lexicon_after_dedup)


def test_out_of_lexicon_text_stays_similar_to_near_duplicates(spark):
    lexicon = build_lexicon(
        documents(spark, [(seed, prose(seed, 50)) for seed in range(30)])
    )
    text = prose(0, 300, "dd")
    variants = [text, text.upper(), replace_words(text, 0, 1), prose(1, 300, "dd")]
    uppercased, one_word_replaced, unrelated = similarity_to_first(
        spark, variants, lexicon
    )
    assert 1 == uppercased > one_word_replaced > 0.8 and unrelated < 0.3


def test_edge_case_fingerprints_match_only_for_equal_texts(odd_docs):
    docs = with_extra_columns(odd_docs, "fingerprint", "_bitmap", "bitmap", "code")
    rows = with_fingerprint(docs, build_lexicon(docs, idf_band=(0.5, 3))).collect()
    texts = [row.text or "" for row in rows]
    doc_fingerprints = [row.fingerprint for row in rows]
    assert len(rows) == len(EDGE_CASE_ROWS) and {row["_bitmap"] for row in rows} == {
        "mine"
    }
    assert (
        len(set(texts))
        == len(set(doc_fingerprints))
        == len(set(zip(texts, doc_fingerprints)))
    )


def test_empty_lexicon_falls_back_to_hashing_all_terms(no_docs, odd_docs):
    lexicon = build_lexicon(no_docs)
    assert with_fingerprint(no_docs, lexicon).collect() == []
    for row in with_fingerprint(odd_docs, lexicon).collect():
        assert row.fingerprint == reference_fingerprint(row.text or "", set())
