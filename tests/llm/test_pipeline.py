import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from grantloom.workspace import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
FOOTER = "Follow us everywhere"
LEAK = generate_text("leak", 30)


def write_tables(data_dir, texts, labels, benchmark_texts):
    rows = [
        (n, text, "xx", f"site{n % 12}" if n else None, len(text or ""))
        for n, text in texts.items()
    ]
    docs = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    labels_table = pa.table(
        [list(labels), list(labels.values())],
        schema=pa.schema({"doc_id": "int64", "toxic": "int32"}),
    )
    benchmark = pa.table(
        [list(range(len(benchmark_texts))), benchmark_texts],
        schema=pa.schema({"item_id": "int64", "text": "string"}),
    )
    for name, table in {
        "documents": docs,
        "labels": labels_table,
        "benchmark": benchmark,
    }.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def planted(tmp_path):
    # "zorvat" is a made-up slur that marks the toxic documents.
    texts = {
        n: f"{generate_text(n, 60, 500)}{' zorvat' * (n % 5 == 1)}\n{FOOTER}"
        for n in range(400)
    }
    texts |= {
        400: FOOTER,
        401: texts[2].upper().replace(FOOTER.upper(), ""),
        402: f"{generate_text(402, 90)} {LEAK}",
    }
    texts |= {403: None, 404: ""}
    return write_tables(
        tmp_path, texts, {n: int(n % 5 == 1) for n in range(300)}, [LEAK]
    )


def test_each_stage_removes_expected_documents(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    for (_, stage), expected_removed_ids in zip(
        corpus_pipeline.STAGES, [set(range(1, 400, 5)), {400}, {401, 404}, {402}]
    ):
        filtered_df = materialize(stage(spark, docs, planted))
        assert filtered_df.dtypes == docs.dtypes
        assert {
            row.doc_id
            for row in docs.join(filtered_df, "doc_id", "left_anti").collect()
        } == expected_removed_ids
        docs = filtered_df
    assert docs.where(
        f"contains(text, '{FOOTER}') OR n_chars <> length(text)"
    ).isEmpty()

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, planted)
    counts = dict(mixed_df.groupBy("source").count().collect())
    assert mixed_df.drop("copy_no").subtract(docs).isEmpty()
    assert counts["site0"] / counts["site10"] == pytest.approx(5, rel=0.15)
    assert counts["site1"] / counts["site10"] == pytest.approx(2, rel=0.15)


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_tables(tmp_path, {}, {}, []))
    assert (
        mixed_df.columns == [*DOCUMENTS_SCHEMA.names, "copy_no"]
        and mixed_df.collect() == []
    )


def test_keeps_one_copy_of_heavily_duplicated_text_with_edge_case_rows(
    spark, tmp_path, without_broadcasts
):
    body = "\n".join(generate_text(f"body {n}", 40) for n in range(5))
    long_text = generate_text("long", 200_000)
    texts = {n: f"{generate_text(n, 60)}\n{FOOTER}" for n in range(24)} | {
        n: f"{body}\n{FOOTER}" for n in range(24, 36)
    }
    data_dir = write_tables(tmp_path, texts | {36: long_text, 37: None}, {1: 0}, [LEAK])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    duplicate_id_df = docs.where("doc_id = 26").selectExpr(
        "24L", "text", "lang", "source", "n_chars"
    )
    null_id_df = docs.where("doc_id = 5").selectExpr(
        "NULL", "reverse(text)", "lang", "source", "n_chars"
    )
    docs = materialize(
        with_conflicting_columns(
            docs.union(docs.where("doc_id IN (3, 24)"))
            .union(duplicate_id_df)
            .union(null_id_df)
        )
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    rows = docs.collect()
    assert sorted(map(str, (row.doc_id for row in rows))) == sorted(
        map(str, [*range(25), 36, 37, None])
    )
    assert {body, long_text, generate_text(3, 60)} <= {row.text for row in rows}
    assert_conflicting_columns_preserved(
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    )
