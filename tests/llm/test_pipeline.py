"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    prose,
    with_extra_columns,
)
from tillstream.sources.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (100 + n, prose(100 + n, 200), "aa", ("news", "wiki")[n % 2]) for n in range(40)
    ]
    bad_rows = [
        (200, prose(1, 200, "dd"), None, "news"),
        (201, prose(2, 200).replace(" ", " | "), "aa", "news"),
        (202, clean_rows[0][1], "aa", "wiki"),
        (203, replace_words(clean_rows[1][1], 0, 2), "aa", "news"),
    ]
    docs = documents(spark, [*clean_rows, *bad_rows, *EDGE_CASE_ROWS])
    docs = with_extra_columns(docs, "row", "score", "kept", "position", "n_tokens")
    columns, id_counts_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    language_filtered, quality_filtered, deduplicated, mixed, encoded = (
        id_counts_by_stage
    )
    assert (
        not {200, 1, 2, 3, -9} & language_filtered.keys() and 201 in language_filtered
    )
    assert (
        quality_filtered.keys() - deduplicated.keys() == {202, 203}
        and 201 not in quality_filtered
    )
    assert deduplicated == Counter([*range(100, 140), 4, 4, None, 7])
    assert (
        mixed.keys() <= deduplicated.keys()
        and max(mixed[n] for n in range(100, 140)) == 3
    )
    assert encoded == mixed
    assert docs.filter("NOT round_trips OR n_tokens != size(token_ids)").isEmpty()


def test_handles_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_full_pipeline_deduplicates_corpus(spark, corpus_dir, corpus):
    rows = corpus_pipeline.run(spark, corpus_dir).drop("token_ids").collect()
    assert sorted(row.sequence_no for row in rows) == [*range(len(rows))]
    text_by_id = {doc["doc_id"]: doc["text"] for doc in corpus}
    sample_counts = Counter(row.doc_id for row in rows)
    assert (
        len(corpus) / 2
        < len(sample_counts)
        == len({text_by_id[doc_id] for doc_id in sample_counts})
    )
    assert max(sample_counts.values()) <= 3 and all(row.round_trips for row in rows)
