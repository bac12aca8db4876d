"""Tests for classifier training, scoring, persistence and explanations on synthetic flows."""

from __future__ import annotations

import dataclasses
import json
import math
from random import Random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from flowsieve.jobs.training import compare_models, train, tune
from flowsieve.model import forest as forest_module
from flowsieve.model import registry
from flowsieve.model.clusters import cluster_by_shape
from flowsieve.model.explain import with_feature_contributions
from flowsieve.model.forest import ForestParams, fit
from flowsieve.model.split import with_split
from flowsieve.operators.categories import with_feature_array
from flowsieve.operators.evaluation import overall_metrics
from flowsieve.schemas import (
    CAPTURE_LINE,
    CATEGORICAL_FEATURES,
    FEATURES,
    FLOW,
    MESSAGE,
    NUMERIC_FEATURES,
)
from flowsieve.session import create_small_dataframe
from flowsieve.sources.inputs import read_table
from flowsieve.sources.topics import FolderFeed
from flowsieve.streaming.runner import StreamConfig
from tests.builders import (
    SMALL_FOREST,
    capture,
    csv_line,
    flow,
    create_dataframe,
    make_message,
    make_payload,
    make_training_flows,
    make_separable_flow,
    values,
)
from tests.faults import fail_once


@pytest.fixture(scope="module")
def noisy_flows(spark):
    """Return flows labeled by packet size and protocol, with label noise in every tenth row."""
    rng = Random(5)
    flows = [
        flow(id=i, smean=rng.randrange(100), proto=rng.choice("abcdefghij"))
        for i in range(400)
    ]
    for row in flows:
        label = (
            "DoS"
            if row["smean"] > 60
            else "Worms" if row["proto"] in "ace" else "Normal"
        )
        row.update(
            stcpb=rng.randrange(2**32),
            attack_cat=label if row["id"] % 10 else "Generic",
        )
    return create_dataframe(spark, flows, FLOW)


@pytest.fixture(scope="module")
def noisy_model(noisy_flows):
    return fit(noisy_flows, ForestParams(num_trees=30, max_depth=4))


def test_predictions_depend_only_on_features(spark, model):
    test_flows = [
        make_separable_flow("DoS", id=1, attack_cat="Normal", label=0),
        make_separable_flow("Fuzzers", id=2, proto="never seen", service=None),
        make_separable_flow("Normal", id=3, attack_cat=None, label=1),
    ]
    assert model.labels == ("Normal", "DoS", "Fuzzers")
    assert values(
        model.score(create_dataframe(spark, test_flows, FLOW)),
        "id",
        "threat_label",
        "harm_score",
    ) == [
        (1, "DoS", 1.0),
        (2, "Fuzzers", 1.0),
        (3, "Normal", 0.0),
    ]


def test_prediction_aggregates_votes_from_all_trees(noisy_flows, noisy_model):
    for row in noisy_model.encode(
        noisy_model.score(noisy_flows.where("id < 5"))
    ).collect():
        votes = noisy_model.forest.predictRaw(row.features).toArray()
        assert votes.sum() == pytest.approx(30)
        assert (row.label_index, row.confidence) == (
            votes.argmax(),
            pytest.approx(votes.max() / 30),
        )


def test_models_are_independent_of_parallelism_and_partitioning(
    spark, small_dir, monkeypatch
):
    def fit_with_parallelism(cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", cores)
        flows_df = read_table(session, small_dir, "labeled_flows").repartition(cores)
        forest = fit(flows_df, ForestParams(num_trees=10, max_depth=3)).forest
        centroids = values(
            cluster_by_shape(flows_df, count=3).select("centre").distinct(), "centre"
        )
        return (
            forest.toDebugString.replace(forest.uid, ""),
            forest.featureImportances,
            centroids,
        )

    assert fit_with_parallelism(2) == fit_with_parallelism(5)


def test_low_max_bins_preserves_all_labels_and_categories(spark):
    rows = [
        flow(id=i, service=f"s{i % 250}", attack_cat=f"c{i % 15}") for i in range(600)
    ]
    flows_df = create_dataframe(spark, rows, FLOW)
    model = fit(flows_df, ForestParams(num_trees=1, max_depth=1, max_bins=8))
    assert (len(model.labels), model.forest.numClasses) == (15, 16)
    encoded = [
        vector.toArray().tolist()
        for _, vector in sorted(
            model.encode(flows_df).select("id", "features").collect()
        )
    ]
    assert encoded == [
        features
        for _, features in values(
            with_feature_array(flows_df, flows_df), "id", "features"
        )
    ]
    assert len({features[FEATURES.index("service")] for features in encoded}) == 250


def test_duplicates_keep_total_weight_and_sampling_approximates_row_limit(
    spark, monkeypatch
):
    def record_weights_and_train(train_df, params):
        weights.append(
            values(
                train_df.groupBy(spark_partition_id()).agg(
                    F.sum("weight").alias("sum")
                ),
                "sum",
            )
        )
        return original_grow(train_df, params)

    weights, original_grow = [], forest_module._grow
    monkeypatch.setattr(forest_module, "_grow", record_weights_and_train)
    duplicates_df = create_dataframe(spark, [flow()], FLOW).selectExpr(
        "*", "explode(sequence(1, 5000)) AS number"
    )
    fit(duplicates_df, ForestParams(1, 1))
    fit(
        duplicates_df.withColumn("smean", col("number")),
        ForestParams(1, 1, max_training_rows=1000),
    )
    assert sum(weights[0]) == 5000
    assert max(weights[0]) < 2000
    assert sum(weights[1]) == pytest.approx(1000, rel=0.1)


def test_compares_saved_models_by_label_without_modifying_registry(spark, site, model):
    candidate = registry.ModelRegistry(spark, site.path("candidate"))
    site.models.save(model)
    candidate.save(dataclasses.replace(model, labels=("Normal", "Worms", "DoS")))
    messages = [
        make_message(offset, make_payload(make_separable_flow(name)))
        for offset, name in enumerate(["Normal", "DoS", "DoS", "Fuzzers"])
    ]
    changes_df = compare_models(
        create_dataframe(spark, [*messages, make_message(9, "{}")], MESSAGE),
        site.models,
        candidate,
    )
    assert sorted(changes_df.collect()) == [
        ("DoS", "Worms", "HIGH", "HIGH", True, False, 2, 2, 0),
        ("Fuzzers", "DoS", "LOW", "HIGH", True, True, 1, 1, 0),
        ("Normal", "Normal", "NONE", "NONE", False, False, 1, 1, 1),
    ]
    assert site.models.folder.latest_version()[0] == 1


def test_fit_handles_nulls_non_finite_values_and_high_cardinality(spark):
    flows = [
        *(
            make_separable_flow("Normal", service=f"banner {i}", state=None)
            for i in range(300)
        ),
        *(
            make_separable_flow("DoS", attack_cat=None, state=None, rate=rate)
            for rate in [math.inf, -math.inf] * 20
        ),
        make_separable_flow("Worms", state=None, dur=math.nan),
    ]
    model = fit(create_dataframe(spark, flows, FLOW), SMALL_FOREST)
    assert model.labels == ("Normal", "Worms")
    assert model.evaluate(create_dataframe(spark, flows, FLOW)) == (1.0, 1.0)
    assert values(
        model.score(create_dataframe(spark, [flows[300]], FLOW)), "threat_label"
    ) == ["UNKNOWN"]


def test_fit_raises_without_complete_flows(spark):
    with pytest.raises(ValueError, match="No training flow"):
        fit(create_dataframe(spark, [flow(swin=None)], FLOW))


def test_metrics_match_mllib(spark):
    rng = Random(6)
    pairs = [
        (float(rng.choice((0, 0, 1, 2))), float(rng.choice((0, 1, 3))))
        for _ in range(200)
    ]
    predictions_df = create_small_dataframe(
        spark, pairs, {"attack_cat": "double", "threat_label": "double"}
    )
    evaluator = MulticlassClassificationEvaluator(
        labelCol="attack_cat", predictionCol="threat_label"
    )
    expected = [
        evaluator.setMetricName(name).evaluate(predictions_df)
        for name in ("accuracy", "f1")
    ]
    assert list(overall_metrics(predictions_df).first()[2:]) == pytest.approx(expected)


def test_predictive_features_have_highest_importance(spark, noisy_model):
    ranked = noisy_model.feature_importance(spark).orderBy("position").collect()
    assert {row.feature_name for row in ranked[:2]} == {"smean", "proto"}
    assert [row.importance for row in ranked[3:]] == [0] * (len(FEATURES) - 3)
    assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_base_rate_and_feature_contributions_sum_to_confidence(
    noisy_flows, noisy_model
):
    contributions_df = with_feature_contributions(
        noisy_model.score(noisy_flows), noisy_model, count=len(FEATURES)
    )
    columns = (
        "id",
        "confidence",
        "base_rate",
        "position",
        "feature_name",
        "feature_value",
        "contribution",
        "smean",
    )
    pdf = contributions_df.select(*columns, "threat_label").toArrow().to_pandas()
    per_flow_pdf = pdf.groupby("id").agg(
        {"confidence": "first", "base_rate": "first", "contribution": "sum"}
    )
    assert len(per_flow_pdf) == 400
    assert np.allclose(
        per_flow_pdf.base_rate + per_flow_pdf.contribution, per_flow_pdf.confidence
    )
    assert set(pdf[pdf.contribution != 0].feature_name) == {"smean", "proto", "stcpb"}
    smean_pdf = pdf[pdf.feature_name == "smean"]
    assert list(smean_pdf.feature_value) == list(map(str, smean_pdf.smean))


def test_save_and_load_preserves_scores(site, noisy_flows, noisy_model):
    assert site.models.save(noisy_model) == 1
    columns = ("id", "threat_label", "confidence", "harm_score")
    assert values(site.models.load().score(noisy_flows), *columns) == values(
        noisy_model.score(noisy_flows), *columns
    )


def test_imported_mllib_pipeline_preserves_predictions(spark, site, noisy_flows):
    string_cols = [*CATEGORICAL_FEATURES, "attack_cat"]
    *index_cols, label_col = (f"{name}_number" for name in string_cols)
    stages = [
        StringIndexer(
            inputCols=string_cols,
            outputCols=[*index_cols, label_col],
            handleInvalid="keep",
        ),
        VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, *index_cols], outputCol="features"
        ),
        RandomForestClassifier(labelCol=label_col, numTrees=5, seed=1),
    ]
    pipeline = Pipeline(stages=stages).fit(noisy_flows)
    labels = pipeline.stages[0].labelsArray[-1]
    pipeline.save(site.path("foreign"))
    registry.save_labels(spark, site.path("labels.json"), labels)
    site.models.save(
        registry.load_pipeline(spark, site.path("foreign"), site.path("labels.json"))
    )
    expected = pipeline.transform(noisy_flows).orderBy("id").collect()
    assert values(
        site.models.load().score(noisy_flows), "id", "threat_label", "confidence"
    ) == [
        (row.id, labels[int(row.prediction)], pytest.approx(max(row.probability)))
        for row in expected
    ]


def test_scores_streaming_dataframe(spark, site, model):
    feed = FolderFeed(spark, site.path("flows"), FLOW)
    predictions = []
    feed.deliver(create_dataframe(spark, [make_separable_flow("DoS")], FLOW))
    config = StreamConfig.until_caught_up(site.checkpoint("scores"))
    scores_df = model.score(feed.stream(config.checkpoint))
    config.for_each_batch(
        scores_df,
        lambda batch_df, _: predictions.extend(values(batch_df, "threat_label")),
    ).awaitTermination()
    assert predictions == ["DoS"]


def test_model_and_label_map_are_replaced_atomically(
    site, model, noisy_model, monkeypatch
):
    with pytest.raises(FileNotFoundError, match="Train one first"):
        site.models.load()
    site.models.save(model)
    fail_once(monkeypatch, registry, "save_labels")
    with pytest.raises(ConnectionError):
        site.models.save(noisy_model)
    current = site.models.load()
    assert (current.version, current.labels) == (1, model.labels)
    assert current.forest.uid == model.forest.uid


def test_training_warns_on_small_dataset_and_saves_label_map(
    spark, site, tmp_path, caplog
):
    lines = capture(
        "a.csv",
        [
            *map(csv_line, [*make_training_flows(DoS=12, Normal=5), flow(dur=None)]),
            "bad line",
        ],
    )
    report = train(
        create_dataframe(spark, lines, CAPTURE_LINE),
        site.models,
        SMALL_FOREST,
        str(tmp_path / "labels.json"),
    )
    assert (
        report.total_rows,
        report.complete_rows,
        report.train_rows + report.test_rows,
    ) == (18, 17, 18)
    assert "Only 18 flows" in caplog.text
    assert json.loads((tmp_path / "labels.json").read_text()) == {
        "0": "DoS",
        "1": "Normal",
    }


def test_tuning_saves_smallest_forest_with_best_f1(spark, site):
    grid = [ForestParams(2, 3), ForestParams(1, 3), ForestParams(1, 1)]
    trials = tune(
        create_dataframe(spark, make_training_flows(), FLOW), site.models, grid
    )
    assert [
        (trial.num_trees, trial.max_depth, trial.weighted_f1 == 1, trial.is_best)
        for trial in trials
    ] == [
        (1, 1, False, False),
        (1, 3, True, True),
        (2, 3, True, False),
    ]
    saved = site.models.load().forest
    assert (saved.getNumTrees, saved.getMaxDepth()) == (1, 3)


def test_train_test_split_is_uniform_and_independent_of_partitioning(spark):
    rows = [
        flow(id=i, attack_cat=("Normal", "DoS", None)[i // 1000]) for i in range(3000)
    ]
    flows_df = create_dataframe(spark, rows, FLOW)
    split = values(with_split(flows_df), "id", "split_name")
    assert values(with_split(flows_df.repartition(5)), "id", "split_name") == split
    assert values(with_split(flows_df, seed=1), "id", "split_name") != split
    for start in range(0, 3000, 500):
        test_fraction = [name for _, name in split[start : start + 500]].count(
            "test"
        ) / 500
        assert test_fraction == pytest.approx(0.2, abs=0.06)
