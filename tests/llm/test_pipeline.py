"""All documents here, including the email address in one of them, are synthetic test data."""

import pyarrow as pa

import corpus_pipeline
from fareline.llm.corpus import DOCUMENT_COLUMNS, read_table
from fareline.workspace import stage
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    documents,
    make_documents_table,
    generate_text,
    write_corpus,
)


def words(seed: int, count: int = 80) -> str:
    return generate_text(seed, count, "abcdefgh")


def test_each_stage_affects_only_its_target_documents(spark, tmp_path, expected_ids):
    benchmark_text = words(1, 25)
    texts = [
        words(2, 20_000),
        None,
        "1234 5678",
        words(3),
        words(3),
        f"{words(3)} and more",
        f"{words(4)} {benchmark_text}",
        f"{words(5)} kim [at] example.com",
    ]
    table = make_documents_table(texts).append_column(
        "score", pa.array(["clash"] * len(texts))
    )
    data_dir = write_corpus(tmp_path, table, [benchmark_text])

    docs, doc_ids_by_stage = read_table(spark, data_dir, "documents"), []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(run_stage(spark, docs, data_dir))
        assert docs.dtypes == documents(spark, []).dtypes
        doc_ids_by_stage.append([row.doc_id for row in collect_sorted_by_id(docs)])
    assert doc_ids_by_stage == [[0, 3, 4, 5, 6, 7], [0, 3, 6, 7], [0, 3, 7], [0, 3, 7]]

    expected_texts = [texts[0], texts[3], f"{words(5)} [EMAIL]"]
    result = collect_sorted_by_id(corpus_pipeline.tokenise(spark, docs, data_dir))
    assert [(row.text, row.n_chars, row.ids) for row in result] == [
        (t, len(t), expected_ids(t)) for t in expected_texts
    ]
    assert all(row.lossless for row in result)


def test_each_stage_handles_nulls_and_duplicate_rows(spark, tmp_path):
    rows = [
        {},
        {"doc_id": 1, "text": ""},
        {"text": words(1)},
        *[{"doc_id": 2, "text": words(2)}] * 2,
    ]
    data_dir = write_corpus(
        tmp_path, pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), [None]
    )
    docs = read_table(spark, data_dir, "documents")
    assert [
        run_stage(spark, docs, data_dir).count()
        for _, run_stage in corpus_pipeline.STAGES
    ] == [3, 5, 5, 5, 5]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, make_documents_table([]))
    )
    assert (
        result.columns == [*DOCUMENT_COLUMNS, "ids", "n_tokens", "lossless"]
        and result.isEmpty()
    )
