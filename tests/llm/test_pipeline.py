"""End-to-end tests that the token files reflect every pipeline stage. The abusive sentence is synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import make_corpus, edge_case_rows, random_text

BENCHMARK_ITEM = random_text("benchmark item", 30)


@pytest.fixture
def data_folder(spark, tmp_path):
    def write_inputs(rows):
        make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        labels = [(doc_id, int(doc_id == 100)) for doc_id, *_ in rows]
        spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_inputs


def test_drops_toxic_duplicate_and_contaminated_docs_and_writes_clean_docs_once_or_twice(
    spark, data_folder
):
    clean_rows = [(doc_id, random_text(doc_id, 300)) for doc_id in range(20)] + [
        row[:2] for row in edge_case_rows()
    ]
    bad_rows = [
        (100, "You are an idiot."),
        (101, random_text(3, 300).upper()),
        (102, f"{random_text('x', 200)} {BENCHMARK_ITEM}"),
    ]
    written = (
        corpus_pipeline.run(spark, data_folder(clean_rows + bad_rows))
        .orderBy("start")
        .collect()
    )
    copy_counts = Counter((row.doc_id, row.ids_crc32) for row in written)
    assert Counter(doc_id for doc_id, _ in copy_counts) == Counter(
        [*range(20), None, 9004, 9005, 9006, 9006, 9007]
    )
    assert set(copy_counts.values()) == {1, 2}
    assert [row.start + row.n_tokens for row in written[:-1]] == [
        row.start for row in written[1:]
    ]


def test_empty_corpus_returns_no_rows(spark, data_folder):
    assert corpus_pipeline.run(spark, data_folder([])).collect() == []
