"""Tests that k-NN quality scoring is exact and separates prose from low-quality text."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from flowsieve.llm import quality
from flowsieve.llm.terms import term_vectors
from flowsieve.session import create_small_dataframe
from tests.builders import values
from tests.llm.corpora import documents, make_edge_case_documents, generate_prose

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def junk(seed):
    """Generate low-quality text by applying one of three synthetic corruptions to prose."""
    words = generate_prose(80, seed).split()
    return ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:1] * 80)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        (seed, generate_prose(80, seed) if seed % 2 else junk(seed))
        for seed in range(120)
    ]
    edge_case_labels = [(None, 1), (1, None), (1, 1), (999, 0), (120, 0), (120, 1)]
    labels = [*((seed, seed % 2) for seed in range(120)), *edge_case_labels]
    return documents(
        spark, [*texts, texts[0], (120, None), (None, "no id")]
    ), create_small_dataframe(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def voters(training):
    return quality.fit_quality_model(*training, dimensions=12, neighbours=5)


def test_each_labelled_document_yields_one_example(voters):
    assert voters.labels.tolist() == [0, 1] * 60 + [0.5]


@pytest.mark.parametrize("sharpness", [1, 32])
def test_blockwise_scores_match_brute_force_search(voters, monkeypatch, sharpness):
    monkeypatch.setattr(quality, "_BLOCK_PRODUCTS", 500)
    texts = pa.array([f"{generate_prose(10 * i, i)} {junk(i)}" for i in range(1, 20)])
    expected = []
    for vector in term_vectors(texts) @ voters.projection:
        nearest = sorted(
            zip(voters.examples @ vector / np.linalg.norm(vector), voters.labels),
            reverse=True,
        )[:5]
        cosines, labels = np.array(nearest).T
        expected.append(np.average(labels, weights=cosines**sharpness))
    assert replace(voters, sharpness=sharpness).score(texts) == pytest.approx(
        expected, abs=1e-4
    )
    assert min(expected) < 0.3 < max(expected)


def test_one_close_example_outweighs_many_distant_ones(voters):
    indices = [0, *range(1, 40, 2)]
    imbalanced_model = replace(
        voters,
        examples=voters.examples[indices],
        labels=voters.labels[indices],
        neighbours=15,
        sharpness=32,
    )
    assert imbalanced_model.score(pa.array([junk(300)]))[0] < quality.ACCEPT_FROM


def test_leave_one_out_errors_exclude_self_matches(voters):
    model = replace(voters, examples=voters.examples[[1, 3]], labels=np.array([0, 1]))
    assert model.left_out_errors(np.arange(2)).tolist() == [2] * len(
        quality.SHARPNESSES
    )


def test_class_imbalance_selects_higher_sharpness_than_label_noise(spark):
    def fit_model(label_fn):
        return quality.fit_quality_model(
            docs_df,
            create_small_dataframe(
                spark,
                [(doc_id, label_fn(doc_id)) for doc_id in range(62)],
                LABEL_SCHEMA,
            ),
        )

    docs_df = documents(
        spark,
        enumerate(
            [*(generate_prose(80, seed) for seed in range(60)), junk(1), junk(4)]
        ),
    )
    imbalanced_model = fit_model(lambda doc_id: int(doc_id < 60))
    noisy_model = fit_model(lambda doc_id: doc_id % 2)
    assert imbalanced_model.sharpness > noisy_model.sharpness
    assert (
        imbalanced_model.score(pa.array([junk(301), generate_prose(80, 301)]))
        >= quality.ACCEPT_FROM
    ).tolist() == [False, True]


def test_all_tied_neighbours_contribute_to_score(voters):
    tied_model = quality.QualityModel(
        voters.projection,
        voters.examples[[1, 1, 1, 1]],
        np.array([1, 0, 0, 0]),
        neighbours=1,
    )
    assert tied_model.score(pa.array([generate_prose(80, 1)])) == pytest.approx([0.25])


def test_keeps_unseen_prose_and_drops_fully_or_partly_corrupted_text(spark, voters):
    texts = [
        generate_prose(60, 500),
        generate_prose(200_000, 501),
        *map(junk, range(502, 505)),
        generate_prose(500) + junk(3) * 500,
        "",
        None,
    ]
    docs_df = documents(spark, enumerate(texts))
    filtered_df = quality.drop_low_quality(docs_df, voters)
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        docs_df.columns,
        [0, 1],
    )


def test_scores_every_edge_case_row(spark, voters):
    rows = make_edge_case_documents()
    scored_rows = quality.score_documents(documents(spark, rows), voters).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert {row.score for row in scored_rows if row.doc_id in (0, 1, 2, 3)} == {0}


def test_sample_is_bounded_and_independent_of_partitioning(training):
    docs_df, labels_df = training
    baseline_model, repartitioned_model = (
        quality.fit_quality_model(
            docs_df.repartition(num_partitions), labels_df, 40, dimensions=8
        )
        for num_partitions in (1, 5)
    )
    assert len(baseline_model.labels) == 40
    assert np.allclose(
        baseline_model.examples @ baseline_model.examples.T,
        repartitioned_model.examples @ repartitioned_model.examples.T,
        atol=1e-5,
    )


def test_model_without_labels_rejects_nothing(spark):
    model = quality.fit_quality_model(
        documents(spark, []), create_small_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert quality.score_documents(
        documents(spark, [(1, junk(1))]), model
    ).collect() == [(1, 1.0, 1)]
    assert quality.score_documents(documents(spark, []), model).collect() == []
