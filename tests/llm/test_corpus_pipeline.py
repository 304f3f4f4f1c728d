"""Test that each corpus pipeline stage correctly transforms the previous stage's output."""

import random
from collections import Counter

import corpus_pipeline
from oddsledger.session import get_shared_folder, create_metadata_df, materialize
from oddsledger.sources.storage import StagingFolder
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    collect_sorted_records,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def write_tables(spark, folder, docs_df, labels: list[tuple]) -> str:
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels_df = create_metadata_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_filter_deduplicate_and_upsample_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {n: random_text(rng, 100) for n in range(150)}
    # Synthetic low-quality and toxic text; a nonsense word is the placeholder for a slur.
    low_quality = {
        n: random_text(rng, 100).replace(" ", " | ") for n in range(200, 240)
    }
    toxic = {n: random_text(rng, 100) + " zzslur" for n in range(300, 340)}
    outliers = {400: random_text(rng, 100, 15), 401: "too short", 402: None, 403: ""}
    duplicates = {500: clean[0], 501: clean[1] + " extra"}
    texts = clean | low_quality | toxic | outliers | duplicates
    rows = [(n, text, "en", (None, "a", "b")[n % 3]) for n, text in texts.items()]
    labels = [
        (n, int(n not in low_quality), int(n in toxic))
        for n in clean | low_quality | toxic
        if n % 4
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, rows[2]]), "kept", "size", "ids"
    )
    folder = write_tables(spark, tmp_path, docs_df, labels)

    id_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, folder))
        assert result_df.dtypes == docs_df.dtypes and set(
            collect_sorted_rows(result_df)
        ) <= set(collect_sorted_rows(docs_df))
        id_counts.append(
            Counter(doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id"))
        )
        docs_df = result_df
    assert id_counts[0].keys() == (clean | outliers | duplicates).keys()
    assert id_counts[1].keys() == (clean | duplicates).keys()
    assert id_counts[2] == dict.fromkeys(clean, 1)
    assert max(id_counts[3].values()) == 2 and abs(id_counts[3].total() - 225) <= 2

    encoded = collect_sorted_records(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    )
    assert Counter(row["doc_id"] for row in encoded) == id_counts[3]
    assert all(
        row["lossless"] and (row["ids"][0], row["ids"][-1]) == (1, 2) for row in encoded
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    folder = write_tables(spark, tmp_path, make_documents_df(spark, []), [])
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_keeps_very_long_document_when_no_labels_are_clean(spark, tmp_path, caplog):
    rng = random.Random(2)
    rows = [
        (doc_id, random_text(rng, num_words), "en", "web")
        for doc_id, num_words in enumerate([60_000, 30, 30])
    ]
    folder = write_tables(spark, tmp_path, make_documents_df(spark, rows), [(1, 0, 0)])
    encoded = collect_sorted_records(corpus_pipeline.run(spark, folder))
    assert {row["doc_id"] for row in encoded} == {
        0,
        1,
        2,
    } and "labelled clean" in caplog.text
    assert encoded[0]["lossless"] and encoded[0]["n_tokens"] > 60_000
    intermediate_stages = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    assert not any(
        StagingFolder.left_under(get_shared_folder(spark), name)
        for name in intermediate_stages
    )
