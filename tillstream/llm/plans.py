"""Preconfigured pipelines that run each operator on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html)
and ``labels`` (doc_id, quality, toxic), each stored as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    lit,
    octet_length,
    regexp_extract,
    sha2,
)

from tillstream.llm import (
    bpe,
    jaccard,
    language,
    licenses,
    mixing,
    quality,
    sharding,
    url_rules,
)
from tillstream.llm.columns import text_or_empty, url_path
from tillstream.llm.fingerprints import build_lexicon, with_fingerprint
from tillstream.llm.site_templates import infer_templates, extract_articles
from tillstream.llm.url_rules import ALLOW, BLOCK, ListedRule
from tillstream.scaling.joins import join_lookup
from tillstream.sources.scratch import materialize, create_scratch_folder

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = 24
# Source weights start out nearly uniform and shift toward the higher-weighted sources as training
# progresses. The mean weights are 1, 2 and 3.
CURRICULUM = ((1.5, 1.0, 0.5), (2.0, 2.0, 2.0), (2.5, 3.0, 3.5))
LISTED_RULES = (
    ListedRule(ALLOW, "org", "/"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's declared licenses, with the span and text of each notice."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", "license", "license_category", "licenses", "notices"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using templates inferred from all pages."""
    pages = read_table(spark, data_dir, "pages")
    articles = extract_articles(pages, infer_templates(pages))
    return articles.select("page_id", "url", "text", "n_chars")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its packed token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    return bpe.encode(docs, vocabulary, packed=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document using a lexicon built from the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return with_fingerprint(docs, build_lexicon(docs)).select("doc_id", "fingerprint")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard.similarity_clusters(read_table(spark, data_dir, "documents"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized training mix, with each document's sampled word count and positions."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.round_robin_schedule(docs, CURRICULUM))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.fit_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its stored size and checksum.

    ``law`` is ``rows``, meaning that shard row counts differ by at most one. Assignment depends on
    shard load as well as the key, so ``grown_shard`` (the assignment after adding a shard) cannot
    be guaranteed and is null.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = text_or_empty("text")
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id",
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the listed rules, falling back to mined rules.

    The last number in a page's URL path is its document ID. Pages of toxic or low-quality
    documents are the block examples, and pages of other labelled documents are the allow examples.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id = regexp_extract(url_path(col("url")), r"(\d++)\D*+$", 1).try_cast("long")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", expr("toxic = 1 OR quality = 0").alias("blocked")
    )
    doc_urls = pages.select("url", doc_id.alias("doc_id"))
    examples = join_lookup(doc_urls, materialize(labels.distinct()), ["doc_id"])
    verdicts = url_rules.classify_urls(
        pages, url_rules.mine_rules(examples), LISTED_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and base and standard policy results."""
    path = f"{create_scratch_folder(spark, 'ledger')}/rows"
    metrics = quality.write_quality_metrics(
        read_table(spark, data_dir, "documents"), path
    )
    results = quality.apply_policy(
        metrics.withColumn("base_failed", quality.BASE_POLICY.violations() != 0)
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return results.select(
        *leading_cols, *[name for name in results.columns if name not in leading_cols]
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words filtered out by each rule of each quality policy."""
    return quality.compute_rule_ablation(
        quality.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )
