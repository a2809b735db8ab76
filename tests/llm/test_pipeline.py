import shutil

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import create_df, read_table_rows
from tillmart.sources.workspace import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "score",
    "ambiguous",
    "kept",
    "evidence",
    "fingerprint",
    "component_id",
    "n_words",
    "doc",
    "a.b",
]


def test_each_stage_drops_its_injected_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = [tuple(doc.values()) for doc in read_table_rows(data_dir, "documents")]
    high_quality_ids = {
        label["doc_id"]
        for label in read_table_rows(data_dir, "labels")
        if label["quality"]
    }
    base_doc = max(
        (row for row in rows if row[0] in high_quality_ids), key=lambda row: len(row[1])
    )
    injected_by_stage = {
        "language_id": {9001: None, 9002: "", 9003: "12 345"},
        "quality_classifier": {9004: base_doc[1].replace(" ", "### ")},
        "simhash_near_dedup": {9005: base_doc[1].replace(" ", "  ")},
        "benchmark_decontamination": {
            9006: " ".join(
                item["text"] for item in read_table_rows(data_dir, "benchmark")[:1]
            )
        },
    }
    rows += [
        base_doc,
        *(
            (doc_id, text, None, None, None)
            for cases in injected_by_stage.values()
            for doc_id, text in cases.items()
        ),
    ]
    docs_df = (
        create_df(spark, rows, DOCUMENTS_SCHEMA)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    )
    input_columns = docs_df.columns
    input_rows = set(docs_df.collect())
    remaining_ids = {doc_id for cases in injected_by_stage.values() for doc_id in cases}

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        output_rows, remaining_ids = docs_df.collect(), remaining_ids - set(
            injected_by_stage[name]
        )
        assert docs_df.columns == input_columns and set(output_rows) <= input_rows
        assert {
            row.doc_id for row in output_rows if row.doc_id > 9000
        } == remaining_ids, name
    assert len(high_quality_ids & {row.doc_id for row in output_rows}) > 0.8 * len(
        high_quality_ids
    )
    first_pieces = pack(spark, docs_df, data_dir).where("piece = 0").collect()
    assert sorted(row.doc_id for row in first_pieces) == sorted(
        {row.doc_id for row in output_rows}
    )


def test_handles_empty_corpus(spark, data_root, tmp_path):
    pq.write_table(
        pq.read_table(f"{data_root}/sf0.001/documents.parquet")[:0],
        tmp_path / "documents.parquet",
    )
    for table in ("labels", "benchmark"):
        shutil.copy(f"{data_root}/sf0.001/{table}.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
