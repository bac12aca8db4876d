"""Tests that the standard forest meets quality thresholds on realistic flows and job row counts reconcile."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowsieve.jobs.bring_up import bring_up
from flowsieve.model import forest
from flowsieve.operators.versions import row_hash
from flowsieve.plans import common_sql as sql
from flowsieve.plans import features, models, streams
from flowsieve.plans.common import read_repartitioned_lines
from flowsieve.schemas import FEATURES, MESSAGE_ID, RECORD
from tests.comparison import assert_matches_sql, run_sql

MIN_QUALITY = 0.75


@pytest.fixture(scope="module", autouse=True)
def each_forest_grown_once():
    """Cache fitted forests, since training is deterministic and several queries use the same params and rows."""

    def train_with_cache(train_df, params):
        key = params, train_df.agg(F.sum(row_hash(train_df))).first()
        if key not in cache:
            cache[key] = original_grow(train_df, params)
        return cache[key]

    cache, original_grow = {}, forest._grow
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(forest, "_grow", train_with_cache)
        yield


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def accuracy(predictions_pdf: pd.DataFrame) -> float:
    return (predictions_pdf.threat_label == predictions_pdf.attack_cat).mean()


def assert_one_row_per_scorable_message(df, data_dir, *extra_columns):
    columns = [*MESSAGE_ID, *extra_columns]
    expected_sql = f"WITH {sql.DECODED_CTE} SELECT {sql.comma_join(columns)} FROM cleaned WHERE scorable"
    assert_matches_sql(df.select(*columns), data_dir, expected_sql)


def test_training_reports_row_counts_and_holdout_metrics(spark, medium_dir):
    result_df = models.train_threat_model(spark, medium_dir)
    counts_sql = f"SELECT count(*) AS total_rows, count(*) FILTER ({sql.IS_COMPLETE}) AS complete_rows FROM good_lines"
    assert_matches_sql(
        result_df.select("total_rows", "complete_rows"),
        medium_dir,
        f"WITH {sql.LINES_CTE} {counts_sql}",
    )
    report = result_df.first()
    assert report.train_rows + report.test_rows == report.total_rows
    assert report.test_rows / report.total_rows == pytest.approx(0.2, abs=0.04)
    assert min(report.accuracy, report.weighted_f1) >= MIN_QUALITY


def test_holdout_accuracy_meets_threshold(spark, medium_dir):
    result_df = models.forest_holdout_predictions(spark, medium_dir)
    columns = ["id", "proto", "sbytes", "attack_cat"]
    complete_flows_sql = (
        f"SELECT {sql.comma_join(columns)} FROM labeled_flows WHERE {sql.IS_COMPLETE}"
    )
    assert_matches_sql(result_df.select(*columns), medium_dir, complete_flows_sql)
    holdout_df = result_df.where("split_name = 'test'").withColumnRenamed(
        "predicted_label", "threat_label"
    )
    assert accuracy(to_pandas(holdout_df)) >= MIN_QUALITY


def test_packet_size_has_higher_importance_than_sequence_numbers(spark, medium_dir):
    ranks = dict(
        models.forest_feature_importance(spark, medium_dir)
        .select("feature_name", "position")
        .collect()
    )
    assert set(ranks) == set(FEATURES)
    assert ranks["smean"] < min(ranks["stcpb"], ranks["dtcpb"])


def test_tuning_marks_the_best_of_four_forests(spark, medium_dir):
    trials = models.forest_tuning(spark, medium_dir).collect()
    assert [trial[:2] for trial in trials] == [(20, 5), (20, 10), (100, 5), (100, 10)]
    (best,) = (trial for trial in trials if trial.is_best)
    assert best.weighted_f1 == max(trial.weighted_f1 for trial in trials) >= MIN_QUALITY


def test_backfilled_scores_separate_attacks_from_normal_traffic(spark, medium_dir):
    result_df = models.backfill_message_scores(spark, medium_dir)
    assert_one_row_per_scorable_message(result_df, medium_dir, "log_id", "attack_cat")
    scores_pdf = to_pandas(result_df)
    is_normal = scores_pdf.attack_cat == "Normal"
    assert accuracy(scores_pdf) >= MIN_QUALITY
    assert (
        scores_pdf.confidence.between(0, 1) & scores_pdf.harm_score.between(0, 1)
    ).all()
    assert (
        scores_pdf.harm_score[~is_normal].mean()
        - scores_pdf.harm_score[is_normal].mean()
        >= 0.4
    )


def test_high_severity_predictions_have_five_ranked_feature_contributions(
    spark, small_dir
):
    contributions_pdf = to_pandas(
        models.explain_alert_verdicts(spark, small_dir)
    ).sort_values("position")
    assert (
        set()
        < set(contributions_pdf.threat_label)
        <= {"Exploits", "DoS", "Backdoor", "Shellcode", "Worms"}
    )
    for _, message_pdf in contributions_pdf.groupby(list(MESSAGE_ID)):
        assert list(message_pdf.position) == [1, 2, 3, 4, 5]
        assert message_pdf.contribution.is_monotonic_decreasing


@pytest.mark.parametrize(
    ("tables", "least_accuracy"), [("medium_dir", MIN_QUALITY), ("odd_dir", 0)]
)
def test_stream_stores_normal_flows_and_latest_harmful_flow_per_id(
    spark, request, tables, least_accuracy
):
    data_dir = request.getfixturevalue(tables)
    result_df = streams.stream_classify_and_route(spark, data_dir)
    assert_one_row_per_scorable_message(result_df, data_dir, *RECORD)
    predictions_pdf = to_pandas(result_df).sort_values(["ingestion_time", *MESSAGE_ID])
    documents_pdf = (
        predictions_pdf[predictions_pdf.is_harmful]
        .dropna(subset="log_id")
        .drop_duplicates("log_id", keep="last")
    )
    assert (
        predictions_pdf.is_harmful == (predictions_pdf.threat_label != "Normal")
    ).all()
    assert (
        predictions_pdf.is_stored
        == (
            ~predictions_pdf.is_harmful
            | predictions_pdf.index.isin(documents_pdf.index)
        )
    ).all()
    assert accuracy(predictions_pdf) >= least_accuracy


def test_labels_match_model_version_active_at_ingestion(spark, medium_dir):
    result_df = streams.retrain_and_restart_stream(spark, medium_dir)
    model_versions_sql = f"""
        WITH {sql.DECODED_CTE}
        SELECT msg_partition, msg_offset,
               if(ingestion_time < (SELECT max(msg_time)::DATE FROM flow_messages), 1, 2) AS model_no
        FROM cleaned WHERE scorable
    """
    assert_matches_sql(
        result_df.select(*MESSAGE_ID, "model_no"), medium_dir, model_versions_sql
    )
    for model_no, source in enumerate(["labeled_flows", "good_lines"], start=1):
        labels_sql = f"SELECT attack_cat FROM {source} WHERE attack_cat NOTNULL GROUP BY 1 ORDER BY count(*) DESC, 1"
        labels = [
            *run_sql(medium_dir, f"WITH {sql.LINES_CTE} {labels_sql}")[0].to_pylist(),
            "UNKNOWN",
        ]
        predictions_pdf = to_pandas(result_df.where(f"model_no = {model_no}"))
        assert list(predictions_pdf.threat_label) == [
            labels[index] for index in predictions_pdf.label_index
        ]
        assert accuracy(predictions_pdf) >= MIN_QUALITY


def test_bring_up_counts_reconcile_with_input_lines(spark, odd_dir):
    result_df = models.end_to_end_bring_up(spark, odd_dir)
    counts_sql = f"""
        WITH {sql.LINES_CTE}
        SELECT count(*) AS published, count(*) - count(proto) AS no_proto,
               count(*) FILTER ({sql.IS_SCORABLE}) AS scored, count(proto) - scored AS incomplete
        FROM good_lines
    """
    assert_matches_sql(
        result_df.select("published", "no_proto", "scored", "incomplete"),
        odd_dir,
        counts_sql,
    )
    report = result_df.first()
    assert (
        report.normal_rows
        == report.routed_normal
        == report.scored - report.routed_harmful
    )
    assert 0 < report.harmful_documents <= report.routed_harmful


def test_bring_up_approximates_attack_rate_and_deduplicates_by_id(
    spark, site, medium_dir
):
    report = bring_up(site, read_repartitioned_lines(spark, medium_dir))
    predictions_pdf = to_pandas(site.verdicts.read())
    assert report.routed_harmful / report.scored == pytest.approx(
        (predictions_pdf.attack_cat != "Normal").mean(), abs=0.1
    )
    assert (
        report.harmful_documents
        == predictions_pdf[predictions_pdf.is_harmful].log_id.nunique()
        < report.routed_harmful
    )


def test_retraining_changes_small_fraction_of_predictions(spark, medium_dir):
    impact_pdf = to_pandas(models.model_swap_impact(spark, medium_dir))
    num_messages = run_sql(
        medium_dir,
        f"WITH {sql.DECODED_CTE} SELECT msg_offset FROM cleaned WHERE scorable",
    ).num_rows
    assert impact_pdf.messages.sum() == num_messages
    assert (
        min(impact_pdf.old_correct.sum(), impact_pdf.new_correct.sum())
        >= MIN_QUALITY * num_messages
    )
    assert (
        0 < impact_pdf[impact_pdf.label_changed].messages.sum() <= 0.15 * num_messages
    )


def test_50_percent_threshold_separates_attacks_from_normal_flows(spark, medium_dir):
    curve = (
        models.detection_threshold_curve(spark, medium_dir)
        .orderBy("threshold_pct")
        .collect()
    )
    assert (curve[0].caught, curve[0].false_alarms) == (
        curve[0].attack_flows,
        curve[0].normal_flows,
    )
    assert curve[50].detection_rate - curve[50].false_alarm_rate >= 0.75


def test_split_preserves_all_flows_and_holds_out_20_percent_per_class(
    spark, medium_dir
):
    result_df = features.train_test_split(spark, medium_dir)
    assert_matches_sql(result_df.drop("split_name"), medium_dir, "FROM labeled_flows")
    for _, class_pdf in (
        to_pandas(result_df).drop_duplicates(keep=False).groupby("attack_cat")
    ):
        if len(class_pdf) >= 100:
            assert (class_pdf.split_name == "test").mean() == pytest.approx(
                0.2, abs=0.01 + 2 / len(class_pdf) ** 0.5
            )
