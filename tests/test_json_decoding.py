"""Tests for decoding JSON messages and poll responses. Malformed payloads are synthetic."""

import json
import math
import random

import pytest
from pyspark.sql.functions import col, struct, when

from dockpulse import schemas
from dockpulse.functions.clock import from_iso
from dockpulse.plans import feed_health, messages, polls
from dockpulse.plans.alerts import decode_valid_alerts
from tests.support import at, frame, physical_plan, collect_records, values

NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b'"text"',
    b'[{"station_id": 1}]',
    b'{"station_id": 1',
    b'{"station_id": 1, "name": "Qu',
    b'{"station_id": 1,}',
    b'{"station_id": 1} x',
    b'{"station_id": 1}}',
    b'{"station_id": 1}]}',
    b'{"station_id": 1}],"x":[1',
    b'{"station_id": 1},{"seal":"1"}]}',
    b'1],"items":[{},{"station_id": 1}',
    b'{"station_id": 1}{"station_id": 2}',
    b'{"station_id": 1},{"station_id": 2}',
    b'{"station_id": "x", "name": tru}',
    b"{'station_id': 1}",
    b"{station_id: 1}",
    b'{"station_id": 01}',
    b'{"station_id": NaN}',
    b'{"station_id": 1, "name": "\xff"}',
    b'{"station_id": 1, "name": "a\nb"}',
]


def topic(spark, payloads):
    rows = [
        {"message_id": i, "received_at": at(0), "value": v}
        for i, v in enumerate(payloads)
    ]
    return frame(spark, rows, schemas.TOPIC_SCHEMA)


def collect_ordered_column(df, column, order_by="message_id"):
    return [row[column] for row in collect_records(df.orderBy(order_by).select(column))]


def test_malformed_or_non_object_payloads_decode_to_null(spark):
    decoded_df = messages.decode_stations(topic(spark, NON_OBJECT_PAYLOADS))
    assert collect_ordered_column(decoded_df, "body") == [None] * len(
        NON_OBJECT_PAYLOADS
    )


@pytest.mark.parametrize(
    "field, cases",
    [
        (
            "station_id",
            {str(2**63 - 1): 2**63 - 1, str(2**63): None, "-0": 0, '"7"': None},
        ),
        (
            "bike_racks",
            {"-2147483648": -(2**31), "2147483648": None, "2.0": None, "1e1": None},
        ),
        (
            "free_racks",
            {"true": None, "[1]": None, '{"free_racks": 1}': None, '""': None},
        ),
        (
            "bike_racks",
            {'{"a": 1, "a": 2}': None, "9" * 1_200: None, "0." + "9" * 1_200: None},
        ),
        (
            "name",
            {
                '" a\\u00e9\\ud83d\\udeb2"': " aé🚲",
                "7": "7",
                "true": "true",
                "[1]": "[1]",
            },
        ),
    ],
)
def test_type_mismatch_does_not_affect_other_fields(spark, field, cases):
    payloads = [
        f' {{"{field}": {text}, "bikes_available": 3}}\n'.encode() for text in cases
    ]
    decoded_df = messages.decode_stations(topic(spark, payloads))
    assert collect_ordered_column(decoded_df, field) == list(cases.values())
    assert set(collect_ordered_column(decoded_df, "bikes_available")) == {3}


def test_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    cases = {
        b'{"station_id": 1, "station_id": 2}': 2,
        b'{"station_id": 1, "station_id": "2"}': None,
        b'{"station_id": "1", "station_id": 2}': 2,
        b'{"station_id": 1, "station_id": null}': None,
        b'{"station_id": 1, "Station_ID": 2, "extra": {"a": 1, "a": 2}}': 1,
    }
    decoded_df = messages.decode_stations(topic(spark, cases))
    assert collect_ordered_column(decoded_df, "station_id") == list(cases.values())


def corrupt_json(rng, text):
    """Replace up to three short substrings of the text with random JSON fragments."""
    fragments = [
        *"{}[]\",:\\-.e0 \t\n'",
        "",
        "",
        "null",
        "true",
        "1e5",
        "\\u00e9",
        "ż",
        '"temp": 1,',
    ]
    for _ in range(rng.randrange(4)):
        start = rng.choice([0, len(text), *rng.choices(range(len(text)), k=8)])
        text = (
            text[:start]
            + rng.choice(fragments)
            + text[start + rng.choice([0, 0, 1, 2, 5]) :]
        )
    return text


def parse_with_python(text):
    try:
        fields = json.loads(text)
    except ValueError:
        return None
    if not isinstance(fields, dict):
        return None
    field_types = {"temp": (int, float), "rain": (int, float), "timestamp": (int,)}
    return {
        k: fields[k] if type(fields.get(k)) in types else None
        for k, types in field_types.items()
    }


def test_decoding_fuzzed_messages_matches_python_json(spark):
    rng = random.Random(7)
    valid_payloads = [
        '{"temp": -12.5, "rain": 30, "timestamp": 176}',
        '{"by": ["a}", {}], "temp": 10}',
    ]
    payloads = [corrupt_json(rng, rng.choice(valid_payloads)) for _ in range(20_000)]
    decoded_df = messages.decode_weather(
        topic(spark, [payload.encode() for payload in payloads])
    )
    weather_struct = struct("temp", "rain", "body.timestamp")
    actual = collect_ordered_column(
        decoded_df.withColumn("read", when(col("body").isNotNull(), weather_struct)),
        "read",
    )
    for payload, fields in zip(payloads, actual):
        expected = parse_with_python(payload)
        for name in ("temp", "rain") if expected else ():
            expected[name] = (
                None if expected[name] in (math.inf, -math.inf) else expected[name]
            )
        assert fields == expected, payload


def test_measurements_accept_any_finite_json_number(spark):
    cases = {"23": 23.0, "1e-2": 0.01, "0.30000000000000004": 0.1 + 0.2}
    cases |= {'"NaN"': None, "1e999": None}
    for rain in ("0", '"wet"'):
        payloads = [f'{{"temp": {text}, "rain": {rain}}}'.encode() for text in cases]
        decoded_df = messages.decode_weather(topic(spark, payloads))
        assert collect_ordered_column(decoded_df, "temp") == list(cases.values())


def test_negative_zero_keeps_sign_when_another_field_has_wrong_type(spark):
    alerts_df = decode_valid_alerts(
        topic(spark, [b'{"temp": -0.0}', b'{"rain": "x", "temp": -0.0}'])
    )
    assert [
        math.copysign(1, temp) for temp in collect_ordered_column(alerts_df, "temp")
    ] == [-1, -1]


def test_iso_timestamps_require_utc_offset(spark):
    cases = {
        "2025-10-20T00:01:05.250Z": at(65.25),
        "2025-10-20T02:01:05+02:00": at(65),
        "2025-10-19T20:31:05-0330": at(65),
        "2025-10-20T01:01+01": at(60),
        "20251020T000105Z": at(65),
        "2025-10-20T00:01:05,5Z": at(65.5),
        "2025-10-20T00:01:05": None,
        "2025-10-20": None,
        "2025-02-30T00:00:00Z": None,
        "2025-10-20T00:01:05 Europe/Paris": None,
        "now": None,
    }
    input_df = spark.createDataFrame(list(enumerate(cases)), "n int, text string")
    parsed_df = input_df.withColumn("instant", from_iso(col("text")))
    assert collect_ordered_column(parsed_df, "instant", "n") == list(cases.values())


def test_filters_do_not_duplicate_json_parsing(spark):
    source_df = topic(spark, [b"{}"]).repartition(2)
    unfiltered_plan = physical_plan(messages.decode_stations(source_df))
    filtered_plan = physical_plan(
        messages.filter_on_time_stations(source_df).filter("occupancy_rate < 10")
    )
    assert filtered_plan.count("from_json") == unfiltered_plan.count("from_json") > 0


def poll_log(spark, bodies):
    common_fields = {"feed_id": 1, "fetched_at": at(0.9), "http_status": 200}
    rows = [
        {"poll_id": i, "body": body, **common_fields} for i, body in enumerate(bodies)
    ]
    return frame(spark, rows, schemas.STATION_POLLS_SCHEMA)


def test_invalid_place_or_city_does_not_affect_other_entries(spark):
    places = [
        7,
        '{"uid": 9}',
        {"uid": "012", "bikes": -1.9, "free_racks": 1e1},
        [],
        {"uid": "-1"},
    ]
    body = json.dumps({"countries": [{"cities": [{"places": places}, "closed"]}, 5]})
    readings_df = polls.extract_station_readings(
        polls.parse_station_polls(poll_log(spark, [body]))
    )
    columns = ["place_index", "station_id", "bikes_available", "free_racks"]
    assert values(readings_df, *columns) == [(2, 12, -1, 10), (4, None, 0, 0)]


@pytest.mark.parametrize(
    "first, bikes",
    [
        ('{"uid": 1, "bikes": 2, "bikes": 3}, 5', 3),
        ('{"uid": 1, "bikes": {"a": 1, "a": 2}}', 0),
        ('{"uid": 1, "bikes": ' + "9" * 1_200 + "}, 5", 0),
    ],
)
def test_duplicate_keys_and_oversized_numbers_do_not_invalidate_poll(
    spark, first, bikes
):
    body = '{"countries": [{"cities": [{"places": [' + first + ', {"uid": 2}]}]}]}'
    polls_df = poll_log(spark, [body])
    readings_df = polls.extract_station_readings(polls.parse_station_polls(polls_df))
    assert values(readings_df, "station_id", "bikes_available") == [(1, bikes), (2, 0)]
    assert values(feed_health.poll_health(polls_df), "usable", "max_places") == [(1, 2)]


def test_temperature_is_parsed_despite_duplicate_key_and_invalid_rain(spark):
    polls_df = poll_log(spark, ['{"main": {"temp": 5}, "rain": [], "a": 1, "a": 2}'])
    assert values(polls.parse_weather_polls(polls_df), "temp", "rain", "reason") == [
        (5.0, 0.0, None)
    ]


def test_invalid_polls_report_rejection_reason(spark):
    valid_body = '{"countries": [{"cities": [{"places": []}]}]}'
    cases = {
        valid_body: None,
        valid_body + "x": "not_an_object",
        f"[{valid_body}]": "not_an_object",
        valid_body.replace("[]", "{}"): "no_places",
        '{"countries": [null, {"cities": [{"places": []}]}]}': "no_places",
    }
    parsed_df = polls.parse_station_polls(poll_log(spark, cases))
    assert collect_ordered_column(parsed_df, "reason", "poll_id") == list(
        cases.values()
    )


def test_duplicate_place_field_is_profiled_once(spark):
    body = '{"countries": [{"cities": [{"places": [{"bikes": 1, "bikes": "2", "uid": null}]}]}]}'
    profile_df = feed_health.field_profile(poll_log(spark, [body]))
    assert values(profile_df, "field", "json_type", "places") == [
        ("bikes", "string", 1),
        ("uid", "null", 1),
    ]
