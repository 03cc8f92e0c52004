"""Pipeline that converts raw documents to token ids in training order.

Each stage takes ``(spark, docs, sf_dir)``. Every stage except the last preserves its input
columns, so a stage can be skipped or rerun on the persisted output of the previous stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from tillstream.llm import bpe, jaccard, language, mixing, quality
from tillstream.llm.plans import CURRICULUM, VOCABULARY_FILE, read_table
from tillstream.session import build_session
from tillstream.sources.files import write_parquet
from tillstream.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages."""
    predictions_df = language.identify_languages(
        _pack_columns(docs), language.fit_language_model(docs)
    )
    return predictions_df.filter("NOT rejected").select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty ones."""
    evaluated_df = quality.apply_policy(
        quality.compute_quality_metrics(_pack_columns(docs))
    )
    return evaluated_df.filter("kept").select("row.*")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id per cluster."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights, in training order."""
    packed_df = _pack_columns(docs, "doc_id", "source")
    return mixing.mix_documents(
        packed_df, mixing.round_robin_schedule(docs, CURRICULUM)
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's sequence number, token ids, and whether they decode back to its text.

    Null text produces no token ids.
    """
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    encoded_df = bpe.encode(mixing.with_stored_order(docs), vocabulary, round_trip=True)
    round_trips = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded_df.select(
        "doc_id",
        "source",
        "sequence_no",
        "n_tokens",
        "token_ids",
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_class),
    ("source_mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to shared Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _pack_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Pack all input columns into a ``row`` struct so operator output cannot overwrite them."""
    return docs.select(struct("*").alias("row"), "text", *required_columns)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    write_parquet(
        run(build_session("corpus pipeline"), arguments.data_dir), arguments.output
    )
