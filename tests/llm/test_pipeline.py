"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from floorpulse.llm.corpus import read_corpus
from tests.llm.samples import make_documents_df, replace_random_words, random_text

# Synthetic test data; "zorblat" is a placeholder for a toxic term.
PASSAGE = random_text(51, 1)
TEST_DOCUMENTS = {
    "null": None,
    "digits": "12 345",
    "toxic": f"{random_text(40, 2)} zorblat {random_text(40, 3)}",
    "original": random_text(200, 4),
    "copy": random_text(200, 4),
    "near copy": replace_random_words(random_text(200, 4), 2, 1),
    "quotes first": f"{PASSAGE}\n{random_text(60, 5)}",
    "quotes last": f"{random_text(60, 6)}\n{PASSAGE}",
    "quotes only": PASSAGE,
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labeled_texts = [
        random_text(60, seed) + " zorblat" * (seed % 4 == 0) for seed in range(100, 300)
    ]
    docs_df = make_documents_df(
        spark, [*labeled_texts, *TEST_DOCUMENTS.values()]
    ).withColumns(
        {"lang": lit("xx"), "n_chars": length("text").cast("long"), "score": lit("own")}
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.range(200).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, corpus_dir, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs_df, data_dir: stage_inputs.append(docs_df) or stage(
            spark, docs_df, data_dir
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(spark, corpus_dir)

    assert all(
        docs_df.dtypes == read_corpus(spark, corpus_dir).dtypes
        for docs_df in stage_inputs
    )
    names_by_id = dict(enumerate(TEST_DOCUMENTS, 200))
    stage_rows = [
        {names_by_id.get(r.doc_id, r.doc_id): r for r in docs_df.collect()}
        for docs_df in stage_inputs
    ]
    assert [
        before.keys() - after.keys()
        for before, after in zip(stage_rows, stage_rows[1:])
    ] == [
        {"null", "digits"},
        {"toxic", *range(0, 200, 4)},
        {"copy", "near copy"},
        {"quotes only"},
    ]
    assert {
        name: row.text
        for name, row in stage_rows[-1].items()
        if row != stage_rows[0][name]
    } == {
        name: TEST_DOCUMENTS[name].replace(PASSAGE, "")
        for name in ("quotes first", "quotes last")
    }
    assert all(row.n_chars == len(row.text) for row in stage_rows[-1].values())
    assert {row.doc_id for row in packed_df.collect()} == {
        row.doc_id for row in stage_rows[-1].values()
    }


def test_empty_corpus_produces_no_sequences(spark, corpus_dir, tmp_path):
    for table in ("documents", "labels"):
        read_corpus(spark, corpus_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
