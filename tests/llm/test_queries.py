"""Test the jobs and pipeline on sample tables, and the pipeline on synthetic and empty inputs."""

import random
import shutil
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stationflow.llm import jaccard_sql, queries
from stationflow.llm.encoding import ID_TYPE, resolve_tokenizer_path
from stationflow.llm.tables import read_table
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    with_conflicting_columns,
)
from tests.llm.test_packing import validated_sequence_lengths


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def write_rows(output_dir, name: str, schema_dir: str, rows: list[dict]) -> None:
    schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet")


def read_rows(input_dir, name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def misleading_dir(tmp_path_factory, sample_dir) -> str:
    """Copy the sample tables with all held-out labels overwritten, to detect label leakage."""
    output_dir = tmp_path_factory.mktemp("misleading")
    for name, overrides in (("documents", {"lang": "xx"}), ("labels", {"quality": 0})):
        rows = [
            r | overrides if is_held_out(r["doc_id"]) else r
            for r in read_rows(sample_dir, name)
        ]
        write_rows(output_dir, name, sample_dir, rows)
    return str(output_dir)


@pytest.mark.parametrize(
    ("job", "truth", "is_right"),
    [
        (queries.document_languages, "documents", "lang_pred = lang"),
        (queries.document_quality, "labels", "predicted = quality"),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, misleading_dir, job, truth, is_right
):
    result = job(spark, sample_dir)
    rows = collect_sorted_by_id(result)
    assert rows == collect_sorted_by_id(job(spark, misleading_dir))
    assert [row.held_out for row in rows] == [is_held_out(row.doc_id) for row in rows]
    with_labels = result.filter("held_out").join(
        read_table(spark, sample_dir, truth), "doc_id"
    )
    assert with_labels.selectExpr(f"avg(int({is_right}))").first()[0] >= 0.9


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{sample_dir}/documents.parquet"))
        expected = conn.sql(jaccard_sql.NEAR_DUPLICATE_GROUPS).fetchall()
    actual = queries.near_duplicate_documents(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_token_jobs_are_consistent_on_sample_data(spark, sample_dir):
    totals = queries.token_length_histogram(spark, sample_dir).first()
    sequence_lengths = validated_sequence_lengths(
        queries.packed_documents(spark, sample_dir).collect(), 1024
    )
    assert (
        sum(sequence_lengths)
        == totals.total_tokens + totals.total_docs
        > 0.98 * 1024 * len(sequence_lengths)
    )
    encoded = queries.sentence_piece_ids(spark, sample_dir)
    assert encoded.filter("has_parity AND round_trips").count() == totals.total_docs


def test_pipeline_applies_every_stage(spark, sample_dir, tmp_path):
    docs = read_rows(sample_dir, "documents")
    labels = read_rows(sample_dir, "labels")
    high_quality_ids = {label["doc_id"] for label in labels if label["quality"] == 1}
    template_doc = next(
        d
        for d in docs
        if d["doc_id"] in high_quality_ids and 1500 < len(d["text"]) < 3000
    )
    words = [
        word
        for word in template_doc["text"].split(" ")
        if not any(map(str.isdigit, word))
    ]
    clean_text, other_text = (
        " ".join(random.Random(seed).sample(words, len(words))) for seed in (1, 2)
    )
    # The corrupted text and the email address are synthetic.
    synthetic_texts = {
        9000: clean_text,
        9001: clean_text,
        9002: f"{clean_text} {words[0]}",
        9003: clean_text.replace(" ", "### "),
        9004: None,
        9005: f"{other_text} made.up@mail.example.com",
    }
    synthetic_docs = [
        template_doc | {"doc_id": doc_id, "text": text}
        for doc_id, text in synthetic_texts.items()
    ]
    write_rows(tmp_path, "documents", sample_dir, docs + synthetic_docs)
    shutil.copyfile(f"{sample_dir}/labels.parquet", tmp_path / "labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.column_names == list(template_doc) for output in stage_outputs)
    ids_by_stage = [set(output["doc_id"].to_pylist()) for output in stage_outputs]
    assert (
        ids_by_stage[0]
        >= ids_by_stage[1]
        > ids_by_stage[2]
        == ids_by_stage[3]
        == {row.doc_id for row in pieces}
    )
    assert 9003 not in ids_by_stage[0] and ids_by_stage[1] & synthetic_texts.keys() == {
        9000,
        9001,
        9002,
        9005,
    }
    assert ids_by_stage[2] & synthetic_texts.keys() == {9000, 9005} and len(
        high_quality_ids & ids_by_stage[1]
    ) >= 0.97 * len(high_quality_ids)

    final_docs = {row["doc_id"]: row for row in stage_outputs[-1].to_pylist()}
    assert final_docs[9000]["text"] == clean_text and final_docs[9005][
        "text"
    ].startswith(other_text)
    assert "made.up" not in final_docs[9005]["text"]
    assert all(row["n_chars"] == len(row["text"]) for row in final_docs.values())
    token_id_bytes = b"".join(row.ids for row in sorted(pieces) if row.doc_id == 9005)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_BPE_FILE))
    assert (
        tokenizer.decode(np.frombuffer(token_id_bytes, ID_TYPE)[:-1])
        == final_docs[9005]["text"]
    )
    assert all(
        row.ids_crc32 == zlib.crc32(row.ids) for row in pieces
    ) and validated_sequence_lengths(pieces, 1024)


def test_language_stage_drops_only_unknown_language_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    unknown_language_docs = make_documents(
        spark, ["Это совсем другой язык.", "12 345 !!!", ""], [-1, -2, -3]
    )
    mixed = docs.unionByName(unknown_language_docs, allowMissingColumns=True)
    assert collect_sorted_by_id(
        corpus_pipeline.keep_known_languages(spark, mixed, sample_dir)
    ) == collect_sorted_by_id(docs)


XFAIL_TOO_SHORT = pytest.mark.xfail(
    reason="A foreign text of two words is within the margin that clean short texts need",
    raises=AssertionError,
    strict=True,
)


@pytest.mark.parametrize(
    "left_out", ["de", pytest.param("en", marks=XFAIL_TOO_SHORT), "es", "fr"]
)
def test_language_stage_drops_unseen_language_in_known_script(
    spark, sample_dir, left_out
):
    docs = read_table(spark, sample_dir, "documents")
    partially_labelled = docs.replace(left_out, None, "lang")
    filtered = corpus_pipeline.keep_known_languages(
        spark, partially_labelled, sample_dir
    )
    assert collect_sorted_by_id(filtered) == collect_sorted_by_id(
        docs.filter(docs.lang != left_out)
    )


def test_language_stage_keeps_short_text_containing_secret_key(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    words = docs.filter("lang = 'en' AND n_chars > 1500").first().text.split()
    # The secret key is synthetic.
    doc_with_key = make_documents(
        spark, [" ".join([*words[:10], "QZXKJVWQZPXKQJZVXWQK"])], [-1]
    )
    mixed = docs.unionByName(doc_with_key, allowMissingColumns=True)
    assert collect_sorted_by_id(
        corpus_pipeline.keep_known_languages(spark, mixed, sample_dir)
    ) == collect_sorted_by_id(mixed)


def test_stages_handle_nulls_long_texts_conflicting_columns_and_empty_input(
    spark, sample_dir
):
    docs = read_table(spark, sample_dir, "documents")
    null_docs = spark.createDataFrame([(None,) * len(docs.columns)] * 2, docs.schema)
    long_doc = (
        docs.filter("n_chars > 1500").limit(1).withColumn("text", F.repeat("text", 200))
    )
    combined = docs.limit(20).union(null_docs).union(long_doc)
    edge_case_docs = with_conflicting_columns(
        combined, "row", "score", "predicted", "replacements"
    )
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, edge_case_docs, sample_dir)
        assert (
            result.count() > 0
            and stage(spark, edge_case_docs.limit(0), sample_dir).collect() == []
        )
        if name != "packing":
            assert (
                result.columns == edge_case_docs.columns
                and result.first().replacements == "mine"
            )
