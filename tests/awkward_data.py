"""Small synthetic input tables that cover the boundary values of every rule.

Timestamps fall on a coarse grid with up to a microsecond of jitter, so ties and gaps of exactly
300, 600, 1,800 and 3,600 seconds are common. One hot station has a third of the rows, IDs need all
64 bits and are not ordered by time, and some messages are deliberately malformed.
"""

import json
import random

from tests.support import T0, at, message, poll, write_tables

HOT_STATION_ID = 2**62 + 1
STATION_IDS = [HOT_STATION_ID] * 6 + [None, -7, 0, 2**62 + 2, *range(1, 9)]
NAMES = ["Quay"] * 12 + [
    "quay",
    "Quay ",
    "",
    None,
    'Żuraw "*_🚲',
    "é" * 255,
    "🚲" * 256,
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"not json",
    b'{"station_id": 1',
    b"[{}]",
    b"\xff\xfe",
    b"{}",
    b"7",
]


def write_edge_case_tables(output_dir, seed):
    rng = random.Random(seed)
    history = _history(rng)
    return write_tables(
        output_dir,
        station_polls=_assign_ids(rng, _station_polls(rng), "poll_id"),
        weather_polls=_assign_ids(rng, _weather_polls(rng), "poll_id"),
        station_messages=_build_topic_rows(rng, _station_messages(rng)),
        weather_messages=_build_topic_rows(rng, _weather_messages(rng)),
        alert_messages=(alerts := _build_topic_rows(rng, _alert_messages(rng))),
        station_status=_assign_ids(rng, history, "id"),
        alert_log=_assign_ids(rng, _alert_log(rng, history), "id"),
        chat_responses=_assign_ids(rng, _chat_responses(rng, alerts), "response_id"),
    )


def _assign_ids(rng, rows, id_col):
    rows = [*rows, *rng.sample(rows, len(rows) // 10)]
    rng.shuffle(rows)
    ids = rng.sample(range(-50, 3 * len(rows)), len(rows))
    return [{**row, id_col: row_id} for row, row_id in zip(rows, ids)]


def _build_topic_rows(rng, rows):
    malformed_rows = [
        {**rng.choice(rows), "value": payload} for payload in MALFORMED_PAYLOADS
    ]
    return _assign_ids(rng, rows + malformed_rows, "message_id")


def _maybe_replace(rng, value, *replacements):
    return rng.choice(replacements) if rng.random() < 0.06 else value


def _jitter(rng):
    return rng.choice([0, 0, 0, 0, 1e-6, -1e-6])


def _counts(rng):
    bikes = rng.choice([0, 0, 1, 2, 2, 3, 9, 10, 18, 20])
    return {
        "bikes_available": _maybe_replace(rng, bikes, None, -1, 500),
        "bike_racks": _maybe_replace(rng, 20, None, 0, -3, 19),
        "free_racks": _maybe_replace(rng, 20 - bikes, None, 0, -bikes, 2**31 - 1),
    }


def _weather(rng):
    return {
        "temp": _maybe_replace(
            rng, rng.choice([-5.0, -0.04, 9.25, 10.0, 20.0, 20.5]), None, 100.5
        ),
        "rain": _maybe_replace(rng, 0.0, None, -1.0, 0.05, 2.5, 7.0),
    }


def _history(rng):
    rows = []
    for station_id in STATION_IDS:
        second, state = rng.randrange(0, 7_200, 300), None
        while second < 11 * 86_400:
            is_stuck = station_id in (1, 2) and state and rng.random() < 0.96
            if not is_stuck:
                state = {"name": _maybe_replace(rng, "Quay", *NAMES), **_counts(rng)}
            bikes = state["bikes_available"]
            rate = _maybe_replace(
                rng, None if bikes is None else bikes * 5.0, None, 9.999999, 1 / 3
            )
            processed_at = second + rng.choice([-1, 0, 2.5, 10, 600, 90_000])
            timestamps = {
                "event_time": at(second + _jitter(rng)),
                "processed_at": at(processed_at),
            }
            in_outage = 5 * 3_600 < second % 86_400 < 7 * 3_600 or second // 86_400 == 4
            if not in_outage:
                row = {
                    "station_id": station_id,
                    "occupancy_rate": rate,
                    **state,
                    **timestamps,
                }
                rows.append({**row, **_weather(rng)})
            second += rng.choice(
                [0, 300, 900, 900, 1_800, 3_600, 3_600, 3_900] * 4 + [50_400]
            )
    return rows


def _alert_log(rng, history):
    low_stock_rows = [
        row
        for row in history
        if (row["occupancy_rate"] or 0) < 10 and rng.random() < 0.7
    ]
    unmatched_rows = [{**row, "station_id": 99} for row in low_stock_rows[:5]]
    return [
        {**row, "sent_at": row["processed_at"]}
        for row in low_stock_rows + unmatched_rows
    ]


def _random_delay(rng):
    return _maybe_replace(
        rng, rng.choice([0, 0, 1, 10, 300, 600]), -1, 600.000001, 1_500, 9_000
    )


def _random_timestamp(rng, second):
    return _maybe_replace(
        rng, T0 + second, None, str(T0), T0 * 1_000, -1, 0, 4_102_444_799, 2.0
    )


def _station_messages(rng):
    rows = []
    for station_id in STATION_IDS:
        second = rng.randrange(0, 900, 150)
        end = rng.choice([12_000, 19_800, 20_000])
        while second < end:
            counts = {
                k: _maybe_replace(rng, v, "7", 2.0, 2**31, True)
                for k, v in _counts(rng).items()
            }
            fields = {"station_id": station_id, "name": rng.choice(NAMES), **counts}
            if not 8_000 < second < 9_500:
                received_at = second + _random_delay(rng)
                rows.append(
                    message(
                        0,
                        received_at,
                        **fields,
                        timestamp=_random_timestamp(rng, second),
                    )
                )
            second += rng.choice([0, 1, 149, 150, 150, 300, 300, 301, 900])
    return rows


def _weather_messages(rng):
    rows, second = [], 900
    while second < 18_000:
        received_at = second + _random_delay(rng)
        rows.append(
            message(
                0,
                received_at,
                **_weather(rng),
                timestamp=_random_timestamp(rng, second),
            )
        )
        second += rng.choice([0, 1, 299, 300, 300, 300, 600] * 3 + [3_600, 4_500])
    return rows


def _alert_messages(rng):
    event_times = [
        "2025-10-20T08:05:00.000Z",
        "2025-10-20T10:05:00+02:00",
        "2025-10-20T08:05:00",
        "soon",
    ]
    rows = []
    for station_id in STATION_IDS:
        second = 0
        for _ in range(25):
            rate = _maybe_replace(
                rng, rng.choice([0.0, 0.05, 0.15, 6.25, 100 / 11]), None, "low", 3
            )
            fields = {
                "station_id": station_id,
                "name": rng.choice(NAMES),
                "occupancy_rate": rate,
            }
            fields.update(
                _counts(rng),
                **_weather(rng),
                capacity=20,
                event_time=rng.choice(event_times),
            )
            sampled_fields = {
                key: value for key, value in fields.items() if rng.random() < 0.95
            }
            rows.append(message(0, second + _jitter(rng), **sampled_fields))
            second += rng.choice([0, 0, 900, 900, 1_800, 1_800, 2_700, 30_600])
    return rows


def _chat_responses(rng, alerts):
    return [
        {
            "message_id": _maybe_replace(rng, alert["message_id"], 10**9),
            "channel": _maybe_replace(
                rng, rng.choice(["discord", "telegram"]), "Discord", "console"
            ),
            "responded_at": at(rng.choice([0, 1, 2, 3, 40_000]) + _jitter(rng)),
            "http_status": rng.choice(
                [200, 399, 400, 428, 429, 429, 499, 500, 503, None]
            ),
            "retry_after": rng.choice([None, None, -1, 0, 7, 2**31 - 1]),
        }
        for alert in alerts
        for _ in range(rng.randrange(13))
    ]


def _station_polls(rng):
    rows = []
    for feed_id in (1, 1, 2, 3):
        for second in [*range(0, 1_800, 300), 30_000, 90_000]:
            places = [
                _maybe_replace(rng, _place(rng, station_id), None, 5, "text", [])
                for station_id in [
                    *STATION_IDS,
                    *range(10 * feed_id, 10 * feed_id + 15),
                ]
                if rng.random() < 0.8
            ]
            status = _maybe_replace(rng, 200, None, 399, 400, 503)
            rows.append(
                poll(
                    0,
                    second + _jitter(rng),
                    _maybe_replace(rng, places, []),
                    feed_id,
                    status,
                )
            )
    bodies = [
        None,
        "",
        "<html>",
        '{"countries": []}',
        '{"countries": 5}',
        rows[0]["body"][:-2],
    ]
    return rows + [
        {**rng.choice(rows), "feed_id": rng.choice([1, 4]), "body": body}
        for body in bodies
    ]


def _place(rng, station_id):
    counts = _counts(rng)
    return {
        "uid": _maybe_replace(rng, station_id, str(station_id), "S-1", 2**63, 3.9),
        "name": rng.choice(NAMES),
        "bikes": _maybe_replace(
            rng, counts.pop("bikes_available"), "007", "5+", 7.5, -1.5, True
        ),
        "lat": _maybe_replace(rng, 52 + rng.randrange(8) * 0.003, None, 90.5, "52"),
        "lng": _maybe_replace(rng, 21 + rng.randrange(8) * 0.004, None, -181, 21),
        rng.choice(["spot", "Bikes"]): rng.choice([True, None, [1], {"a": 1}]),
        **counts,
    }


def _weather_polls(rng):
    rain_values = [{"1h": 0.3}, {"1h": 2}, {"3h": 1.0}, {"1h": "1"}, {}, None, 5, [1]]
    temps = [7.5] * 6 + [-3, None, "7"]
    payloads = [
        {"main": {"temp": rng.choice(temps)}, "rain": rain, "dt": 1}
        for rain in rain_values * 2
    ]
    bodies = [
        *map(json.dumps, payloads),
        None,
        "[]",
        '{"main": 5}',
        '{"main": {"temp": 1',
    ]
    return [
        {
            "fetched_at": at(rng.randrange(0, 1_500, 300) + _jitter(rng)),
            "http_status": _maybe_replace(rng, 200, None, 404),
            "body": body,
        }
        for body in bodies
    ]
