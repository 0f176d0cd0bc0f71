"""End-to-end tests of the corpus pipeline stages. The toxic examples are synthetic."""

from __future__ import annotations

import corpus_pipeline
from stencilmart.sources.folders import ScratchFolder
from tests.llm.conftest import DOCS_SCHEMA, generate_text

SCHEMA = f"{DOCS_SCHEMA}, lang string, source string, kept int, row int, score int, `a.b` int"


def write_tables(frame, folder, docs):
    tables = {
        "documents": frame(SCHEMA, *((*doc, 1, None, 2, 3) for doc in docs)),
        "labels": frame("doc_id bigint, toxic int"),
        "benchmark": frame("item_id bigint, text string", (1, generate_text(99, 30))),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return tables["documents"]


def test_each_stage_drops_expected_documents(spark, frame, tmp_path):
    texts = {n: generate_text(n, 200) for n in range(1, 9)} | {
        9: None,
        10: f"{generate_text(10, 50)}. You worthless idiot!",
        11: generate_text(1, 200).upper(),
        12: f"{generate_text(2, 200)} and more",
        13: f"{generate_text(13, 100)} {generate_text(99, 12)}",
    }
    rows = [(n, text, None, "books" if n % 2 else "news") for n, text in texts.items()]
    rows += [rows[2], *((n, generate_text(n, 200), "en", "web") for n in range(20, 60))]
    rows += [(None, generate_text(60, 200), "en", "news"), (0, "", "en", "news")]
    rows += [(61, generate_text(61, 200_000), "en", None)]
    docs, dropped_ids = write_tables(frame, tmp_path, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs, docs = docs, ScratchFolder(spark, "test").store(
            stage(spark, docs, str(tmp_path))
        )
        output_docs = docs.drop("position") if name == "mixing" else docs
        input_rows, output_rows = set(input_docs.collect()), output_docs.collect()
        assert (
            output_docs.dtypes == input_docs.dtypes and set(output_rows) <= input_rows
        )
        dropped_ids[name] = {row.doc_id for row in input_rows - set(output_rows)}
    assert len(dropped_ids.pop("mixing")) > 30 and len(output_rows) == len(
        set(output_rows)
    )
    assert {row.source for row in output_rows} == {"books", "news", "web"}
    assert sorted(row.position for row in docs.collect()) == list(
        range(len(output_rows))
    )
    assert list(dropped_ids.values()) == [{10}, {0, 1}, {12}, {13}]


def test_empty_corpus_returns_empty_result(spark, frame, tmp_path):
    docs = write_tables(frame, tmp_path, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.dtypes == [*docs.dtypes, ("position", "bigint")]
        and result.collect() == []
    )
