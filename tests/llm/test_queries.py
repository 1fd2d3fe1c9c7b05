"""End-to-end tests for the built-in queries and the corpus pipeline."""

import hashlib
import struct
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barwright.llm import plain_sql, queries
from barwright.llm.tables import DOCUMENT_COLUMNS
from barwright.sources.scratch import materialise
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_words,
    generate_prose,
    make_documents_table,
)


def read_column_by_id(data_dir, table_name, column):
    columns = pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.line_dedup, plain_sql.LINE_DEDUP),
        (queries.exact_dedup, plain_sql.EXACT_DEDUP),
    ],
    ids=["line_dedup", "exact_dedup"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(medium_dir, "documents.parquet"))).create_view(
            "documents"
        )
        assert_same_rows(
            query(spark, medium_dir), pa.table(connection.sql(sql).arrow())
        )


def test_token_digests_match_library_tokenizer(spark, small_dir, library_tokenizer):
    rows = collect_by_id(queries.bpe_round_trip(spark, small_dir))
    for doc_id, text in read_column_by_id(small_dir, "documents", "text").items():
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        ids_csv = ",".join(map(str, ids))
        digests = [
            hashlib.sha256(value.encode()).hexdigest() for value in (ids_csv, text)
        ]
        assert tuple(rows[doc_id]) == (doc_id, len(ids), *digests)


def test_language_id_is_accurate_on_held_out_split(spark, medium_dir):
    languages = read_column_by_id(medium_dir, "documents", "lang")
    rows = queries.language_id(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(languages) and sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_classifier_is_accurate_on_held_out_split(spark, medium_dir):
    labels = read_column_by_id(medium_dir, "labels", "quality")
    rows = collect_by_id(queries.quality_classifier(spark, medium_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows.items()
    )
    is_correct = [
        rows[doc_id].predicted == label
        for doc_id, label in labels.items()
        if rows[doc_id].held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_each_pipeline_stage_produces_expected_output(spark, library_tokenizer):
    clean_texts = {
        n: generate_prose(n, 120, "el" if n % 2 else "ka") for n in range(40)
    }
    rows = [
        (n, f"Home | About\n{text}", "el" if n % 2 else "ka")
        for n, text in clean_texts.items()
    ]
    rows += [
        rows[3],
        (50, clean_texts[0], "ka", None),
        (51, replace_words(clean_texts[2], [60]), "ka", "mirror"),
        (52, " ".join(map(str, range(100))), None),
        (53, generate_prose(53, 120, "el"), None),
        *[(100 + index, text) for index, text in enumerate(ODD_TEXTS)],
    ]
    docs_df = make_documents_df(spark, rows)
    results = []
    for name, run_stage in corpus_pipeline.STAGES:
        docs_df = materialise(run_stage(spark, docs_df, ""), name)
        results.append(collect_by_id(docs_df))
    quality_filtered, language_filtered, stripped, deduplicated, packed = results

    assert set(quality_filtered) == {*clean_texts, 50, 51, 52, 53}
    assert (
        set(language_filtered) == set(stripped) == {*clean_texts, 50, 51, 53}
        and language_filtered[53].lang == "el"
    )
    assert all(
        stripped[n][1::3] == (text, len(text)) for n, text in clean_texts.items()
    )
    assert set(deduplicated) == set(packed) == {
        *clean_texts,
        53,
    } and docs_df.count() == len(packed)
    assert all(tuple(result[0].asDict()) == DOCUMENT_COLUMNS for result in results[:-1])
    ids = [*library_tokenizer.encode(clean_texts[7], add_special_tokens=False).ids, 2]
    assert packed[7].ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_written_sequences_decode_to_retained_documents(
    spark, tmp_path, library_tokenizer
):
    texts = [generate_prose(seed, 60) for seed in range(20)]
    rows = [
        (doc_id, text, None, None)
        for doc_id, text in enumerate([*texts, texts[0], "short"])
    ]
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
    corpus_pipeline.write_sequences(spark, str(tmp_path), str(tmp_path / "sequences"))

    actual = {}
    for row in pq.read_table(tmp_path / "sequences").to_pylist():
        chunks = np.split(np.frombuffer(row["ids"], "<u4"), row["offsets"][1:])
        decoded = [library_tokenizer.decode(ids[:-1].tolist()) for ids in chunks]
        actual |= zip(row["doc_ids"], decoded)
    assert actual == dict(enumerate(texts))


def test_pipeline_handles_empty_input(spark, tmp_path):
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
