"""End-to-end pipeline tests on a synthetic corpus with documents for each filtering stage to remove."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from quotelab.llm.queries import VOCABULARY_FILE
from tests.llm.corpus import ZipfTextGenerator

CONFLICTING_COLUMNS = ("keep", "leaks", "row", "rank", "document", "token_ids")
SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string()}
        | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}


def write_tables(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents_and_preserves_columns(
    spark, tmp_path, monkeypatch
):
    generator = ZipfTextGenerator(22)
    benchmark_item = generator.text(30)
    clean_docs = {n: generator.text(60 + n) for n in range(80)} | {
        80: generator.text(50_000),
        None: generator.text(70),
    }
    dropped_by_stage = [
        {100 + n: generator.text(80).upper().replace(" ", "!! ") for n in range(20)}
        | {120: None, 121: " "},
        {200: clean_docs[0].replace(" ", "\n"), 201: clean_docs[1]},
        {
            300: generator.edited(clean_docs[70], 1),
            301: generator.edited(clean_docs[80], 100),
        },
        {
            400: f"{generator.text(90)} {benchmark_item}",
            401: f"{generator.edited(benchmark_item, 4)} {generator.text(90)}",
        },
    ]
    rows = [
        (*row, *CONFLICTING_COLUMNS)
        for texts in (clean_docs, {2: clean_docs[2]}, *dropped_by_stage)
        for row in texts.items()
    ]
    labels = [(n, 1) for n in range(0, 80, 2)] + [(n, 0) for n in range(100, 110)]
    data_dir = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(0, benchmark_item)]
    )

    stage_inputs = []

    def capture_input(stage_fn):
        return lambda spark, docs, sf_dir: stage_inputs.append(
            docs.collect()
        ) or stage_fn(spark, docs, sf_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded_rows = corpus_pipeline.run(spark, data_dir).collect()
    for before, after, dropped_docs in zip(
        stage_inputs, stage_inputs[1:], dropped_by_stage, strict=False
    ):
        assert set(map(tuple, after)) == {
            tuple(row) for row in before if row.doc_id not in dropped_docs
        }
        assert list(after[0].asDict()) == SCHEMAS["documents"].names

    hf_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    assert len(encoded_rows) == len(clean_docs)
    assert all(
        row.token_ids == hf_tokenizer.encode(clean_docs[row.doc_id]).ids
        for row in encoded_rows
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
