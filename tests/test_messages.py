"""Tests for message decoding, cleaning, quarantine and recovery. The malformed messages are synthetic."""

from __future__ import annotations

import math

import pytest

from flowsieve.jobs.ingestion import quarantine_messages
from flowsieve.operators.messages import (
    clean,
    decode,
    repair_missing_features,
    scorable,
    find_unscorable_messages,
)
from flowsieve.schemas import MESSAGE, MESSAGE_FIELDS
from tests.builders import create_dataframe, make_message, make_payload, values


def create_messages_df(spark, *payloads):
    return create_dataframe(
        spark,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
        MESSAGE,
    )


def collect_decoded_rows(spark, *payloads):
    return (
        decode(create_messages_df(spark, *payloads))
        .orderBy("msg_offset")
        .select(*MESSAGE_FIELDS)
        .collect()
    )


def test_malformed_or_non_object_json_decodes_to_nulls(spark):
    payload = make_payload()
    invalid_payloads = [
        None,
        "",
        "text",
        "7",
        "null",
        f"[{payload}]",
        payload[:-1],
        payload[:200],
        payload.replace('"', "'"),
    ]
    assert [set(row) for row in collect_decoded_rows(spark, *invalid_payloads)] == [
        {None}
    ] * len(invalid_payloads)


def test_truncated_json_decodes_to_nulls_even_after_type_mismatch(spark):
    payload = make_payload(spkts="12", sttl={"a": 1})
    rows = collect_decoded_rows(
        spark, *(payload[:length] for length in range(len(payload)))
    )
    assert {value for row in rows for value in row} == {None}


@pytest.mark.parametrize(
    ("field", "sent"),
    [
        ("spkts", [12.0, "12", False, 2**31, [1], {"a": 1}, math.nan, ""]),
        ("sbytes", [1e3, 2**63, "", True]),
        ("dur", ["1.5", "NaN", "Infinity", "-Infinity", True, [1.5], ""]),
    ],
)
def test_type_mismatch_nulls_only_affected_field(spark, field, sent):
    valid_row, *invalid_rows = collect_decoded_rows(
        spark, make_payload(), *(make_payload(**{field: value}) for value in sent)
    )
    assert [row.asDict() for row in invalid_rows] == [
        valid_row.asDict() | {field: None}
    ] * len(sent)


def test_string_field_coerces_other_types_to_json_text(spark):
    log_ids = [7, 1.5, True, math.nan, 'é\n"', '"dur": "NaN"']
    rows = collect_decoded_rows(
        spark, *(make_payload(log_id=value) for value in log_ids)
    )
    assert [row.log_id for row in rows] == [
        "7",
        "1.5",
        "true",
        "NaN",
        'é\n"',
        '"dur": "NaN"',
    ]


def test_json_truncated_inside_string_field_is_rejected_as_non_object(spark):
    payload = '{"proto":"tcp","service":{"k":[1,{"NaN":NaN}]},"state":"FIN"}'
    flows_df = decode(
        create_messages_df(spark, *(payload[:length] for length in range(len(payload))))
    )
    assert {
        value for row in flows_df.select(*MESSAGE_FIELDS).collect() for value in row
    } == {None}
    assert set(values(find_unscorable_messages(flows_df), "reason")) == {
        "not_an_object"
    }


def test_nested_json_is_preserved_as_text(spark):
    nested = [
        '{"dur":"NaN"}',
        '{"dur":NaN,"state":NaN}',
        '["NaN",NaN,"-Infinity","NaN\ufdd0"]',
    ]
    rows = collect_decoded_rows(
        spark, *(f'{{"dur":"NaN","service":{text},"rate":NaN}}' for text in nested)
    )
    assert [(row.dur, row.service, math.isnan(row.rate)) for row in rows] == [
        (None, text, True) for text in nested
    ]


def test_clean_fills_defaults_idempotently_and_preserves_other_values(spark):
    incomplete_payload = make_payload(
        dur=math.nan,
        spkts=None,
        rate=-1.0,
        swin=None,
        proto="",
        service=None,
        state=None,
        attack_cat=None,
    )
    cleaned_df = clean(
        decode(create_messages_df(spark, incomplete_payload, make_payload(proto=None)))
    )
    columns = (
        "dur",
        "spkts",
        "rate",
        "swin",
        "proto",
        "service",
        "state",
        "attack_cat",
    )
    assert values(cleaned_df, *columns) == [
        (0.0, 0, -1.0, None, "", "-", "UNKNOWN", "Normal")
    ]
    assert clean(cleaned_df).collect() == cleaned_df.collect()


def test_every_message_is_scorable_or_rejected_with_reason(spark):
    flows_df = decode(
        create_messages_df(
            spark,
            make_payload(dur=None),
            None,
            "{}",
            make_payload(tcprtt=math.nan, swin=None),
        )
    )
    assert values(scorable(flows_df), "msg_offset") == [0]
    assert values(
        find_unscorable_messages(flows_df), "msg_offset", "reason", "missing_features"
    ) == [
        (1, "not_an_object", None),
        (2, "no_proto", None),
        (3, "missing_feature", "swin,tcprtt"),
    ]


def test_repair_casts_integral_floats_and_zero_fills_missing_features(spark):
    invalid_payload = make_payload(
        swin=255.0, spkts=4.0, dwin=2.5, smean=2.0**31, dmean="3.0", service='": 1.0,'
    )
    flows_df = repair_missing_features(
        decode(create_messages_df(spark, invalid_payload, make_payload()))
    )
    columns = (
        "swin",
        "spkts",
        "dwin",
        "smean",
        "dmean",
        "service",
        "restored_fields",
        "zero_filled",
    )
    assert values(flows_df, *columns) == [(255, 4, 0, 0, 0, '": 1.0,', 2, 3)]


def test_quarantine_rerun_adds_only_new_messages(spark, site):
    assert quarantine_messages(
        create_messages_df(spark, "junk", make_payload()), site.quarantine
    ) == {"not_an_object": 1}
    all_messages_df = create_messages_df(spark, "junk", make_payload(), "{}")
    assert quarantine_messages(all_messages_df, site.quarantine) == {
        "not_an_object": 1,
        "no_proto": 1,
    }
