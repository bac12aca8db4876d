"""Test that each pipeline stage applies its transformation and passes all other data through."""

from __future__ import annotations

import corpus_pipeline
from flowsieve.llm.queries import read_table
from flowsieve.session import materialize_as_parquet
from tests.builders import values
from tests.llm.corpora import documents, generate_prose


def test_each_stage_drops_expected_documents(spark, medium_dir):
    text = generate_prose(400)
    duplicate_row = (6, generate_prose(60, 6))
    # Document 2 is deliberately low quality.
    rows = [
        (1, text),
        (2, "!! ".join(text.upper().split())),
        (3, text.replace(" ", "\n")),
    ]
    rows += [
        (4, f"{text} One more."),
        (5, generate_prose(60_000, 5)),
        duplicate_row,
        duplicate_row,
    ]
    rows += [(7, None), (8, ""), (None, generate_prose(60, 9))]
    docs_df = documents(spark, rows)
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize_as_parquet(stage(spark, docs_df, medium_dir))
        assert name == "best_fit_packing" or result_df.columns == docs_df.columns
        docs_df = result_df
        doc_ids_by_stage.append(values(docs_df, "doc_id"))
    assert doc_ids_by_stage[:3] == [
        [None, 1, 3, 4, 5, 6, 6],
        [None, 1, 4, 5, 6],
        [None, 1, 5, 6],
    ]
    assert values(docs_df.filter("piece = 0"), "doc_id") == doc_ids_by_stage[2]


def test_empty_input_returns_no_sequences(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
