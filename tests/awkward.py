"""Randomized edge-case input tables, constrained only by their schemas.

All data is synthetic. Invalid timestamps and malformed JSON are intentional.
"""

import json
from datetime import UTC, date, datetime, timedelta, timezone
from random import Random
from zoneinfo import ZoneInfo

from tests.builders import HALF_HOUR, history_url

METERS = [-5, 0, 1, 2, 3, 4, 2**62]
TIME_ZONES = [
    *[ZoneInfo("Europe/London")] * 6,
    UTC,
    timezone(timedelta(hours=5, minutes=45)),
    timezone(timedelta(hours=-11, minutes=-30)),
    timezone(timedelta(hours=14)),
]
# Histories span the first summary date, both DST transitions, and month and year boundaries.
START_TIMES = [
    datetime(*day, 18, tzinfo=UTC)
    for day in [
        (2020, 12, 30),
        (2021, 3, 27),
        (2021, 6, 29),
        (2021, 10, 30),
        (2021, 12, 31),
    ]
]
BAD_TIMES = [
    *("", "junk" * 50, "2021-06-01", "2021-06-01T00:30:00", "2021-06-01 00:30:00Z"),
    *("2021-02-29T00:00:00Z", "2021-13-01T00:00:00Z", "2021-06-01T24:00:00Z"),
    *("2021-06-01T23:59:60Z", "2021-06-01T00:30:00.0Z", "2021-6-01T00:30:00Z"),
    *("2021-06-01T00:30:00+01", "2021-06-01T00:30:00+01:60", "2021-06-01T00:30:00z"),
    *(" 2021-06-01T00:30:00Z", "2021-06-01T00:30:00Z\n", "２０２１-06-01T00:30:00Z"),
]
BAD_BODIES = [
    *(None, "", " ", "null", "7", "<html>busy</html>", '{"detail": "Not found."}'),
    *('{"results": null}', '{"results": {}}', '{"results": "[]"}', '[{"results": []}]'),
    *('{"results": [{"consumption": 1', '{"results": []} extra', "{'results': []}"),
    *('{"Results": []}', '{"results": []}, {"results": []}'),
]


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    random = Random(seed)
    return {
        "meters": _meters(random),
        "api_pages": _pages(random),
        "raw_readings": _with_random_ids(random, _raw_readings(random)),
        "staged_readings": _with_random_ids(random, _staged_readings(random)),
        "end_readings": _with_random_ids(
            random,
            [
                (meter_id, kwh, end)
                for meter_id, kwh, _, end in _staged_readings(random)
            ],
        ),
        "stored_days": _with_random_ids(random, _stored_days(random)),
        "stored_ymd": _with_random_ids(random, _stored_ymd(random)),
        "tariffs": _with_random_ids(random, _tariffs(random)),
    }


def _with_random_ids(random: Random, rows: list[tuple]) -> list[tuple]:
    """Prepend unique, unordered ids, including negatives and values beyond double precision."""
    ids = random.sample(range(-len(rows), len(rows) + 1), len(rows))
    return [(n + 2**60 if n > 0 else n, *row) for n, row in zip(ids, rows)]


def _maybe_edge_case(
    random: Random, probability: float, edge_cases: list, default: object
) -> object:
    return random.choice(edge_cases) if random.random() < probability else default


def _generate_readings(
    random: Random, start: datetime, count: int
) -> list[tuple[float, datetime, datetime]]:
    """Generate half-hourly readings with anomalies.

    These include gaps, duplicates, corrections, stuck values and irregular intervals.
    """
    readings, kwh, stuck_remaining = [], 0.0, 0
    for _ in range(count):
        if stuck_remaining:
            stuck_remaining -= 1
            start += HALF_HOUR
            readings.append((kwh, start, start + HALF_HOUR))
            continue
        stuck_remaining = _maybe_edge_case(random, 0.02, [2, 10, 11, 12, 20], 0)
        start += HALF_HOUR * _maybe_edge_case(random, 0.12, [0, 0, 0, 0, 2, 5, 6], 1)
        typical_kwh = random.randrange(2500) / 1e3
        kwh = _maybe_edge_case(
            random, 0.15, [0.0, -0.0, -0.25, 1.5, 20.0, kwh], typical_kwh
        )
        interval_start = start + timedelta(
            seconds=_maybe_edge_case(random, 0.04, [1, 900, -900], 0)
        )
        minutes = _maybe_edge_case(random, 0.06, [-30, 0, 15, 60, 1440, 30.5], 30)
        readings.append(
            (kwh, interval_start, interval_start + timedelta(minutes=minutes))
        )
    return readings


def _format_random_timestamp(random: Random, timestamp: datetime) -> str:
    text = timestamp.astimezone(random.choice(TIME_ZONES)).isoformat()
    variants = [text, text.replace("+00:00", "Z"), text[:-3] + text[-2:]]
    return _maybe_edge_case(random, 0.02, BAD_TIMES, random.choice(variants))


def _meters(random: Random) -> list[tuple]:
    def random_settings() -> tuple:
        tariff_name = random.choice(["Night", "Owl", "Flat", "night", None])
        return tariff_name, random.choice([True, False, None])

    def random_identifier() -> str | None:
        value = random.choice(["a", "A", " a", "é", "É", "\ta"]) + str(
            random.randrange(14)
        )
        return _maybe_edge_case(random, 0.2, [None, "", " "], value)

    account_ids = [7, 7, 8, None]
    fetched_meters = [
        (m, random.choice(account_ids), f"P{m}", f"S{m}", *random_settings())
        for m in METERS[1:]
    ]
    return fetched_meters + [
        (m, 9, random_identifier(), random_identifier(), *random_settings())
        for m in range(10, 60)
    ]


def _raw_readings(random: Random) -> list[tuple]:
    rows = []
    for meter_id in random.sample(METERS, 6):
        start_times = random.sample(START_TIMES, random.randint(1, 4))
        for start_time in start_times:
            for kwh, start, end in _generate_readings(
                random, start_time, random.randint(60, 200)
            ):
                delay = timedelta(hours=random.choice([-3, 5, 24, 30, 48, 2000]))
                delay -= timedelta(microseconds=random.randint(0, 1))
                loaded_at = end.replace(tzinfo=None) + delay
                rows.append(
                    (
                        meter_id,
                        kwh,
                        _format_random_timestamp(random, start),
                        _format_random_timestamp(random, end),
                        loaded_at,
                    )
                )
    return rows


def _staged_readings(random: Random) -> list[tuple]:
    def to_naive_with_jitter(timestamp: datetime) -> datetime:
        jitter = timedelta(microseconds=_maybe_edge_case(random, 0.1, [-1, 1], 0))
        return timestamp.replace(tzinfo=None) + jitter

    return [
        (meter_id, kwh, to_naive_with_jitter(start), to_naive_with_jitter(end))
        for meter_id in METERS
        for start_time in random.sample(START_TIMES, 3)
        for kwh, start, end in _generate_readings(
            random, start_time, random.randint(5, 90)
        )
    ]


def _pages(random: Random) -> list[tuple]:
    def build_result(kwh: float, start: datetime, end: datetime) -> object:
        fields = {
            "consumption": _maybe_edge_case(
                random, 0.05, [None, "0.5", True, [1], {}, 3, 1e-7], kwh
            ),
            "interval_start": _format_random_timestamp(random, start),
            "interval_end": _maybe_edge_case(
                random, 0.01, [None], _format_random_timestamp(random, end)
            ),
            "extra": {"consumption": 9, "results": []},
        }
        fields.pop(_maybe_edge_case(random, 0.05, list(fields), "extra"))
        return _maybe_edge_case(random, 0.02, [None, 5, "text", []], fields)

    def build_page(
        meter_id: int,
        fetch_id: int,
        page_number: int,
        last_page: int,
        start_time: datetime,
    ) -> tuple:
        def build_url(page_number: int) -> str:
            return history_url(meter_id, f"?page={page_number}" if page_number else "")

        valid_next_url = build_url(page_number + 1) if page_number < last_page else None
        next_url = _maybe_edge_case(
            random, 0.1, [build_url(0), build_url(99), ""], valid_next_url
        )
        readings = _generate_readings(
            random,
            start_time + page_number * 30 * HALF_HOUR,
            random.choice([0, 25, 40]),
        )
        payload = {
            "count": random.choice([80, -1, 2.5, "80", None]),
            "next": next_url,
            "results": [build_result(*values) for values in readings],
        }
        text = json.dumps(payload, indent=random.choice([None, 2]))
        fetched_at = datetime(2022, 2, 1)
        return (
            fetch_id,
            meter_id,
            fetched_at,
            build_url(page_number),
            _maybe_edge_case(random, 0.08, BAD_BODIES, text),
        )

    rows = [
        (0, 3, datetime(2022, 2, 1), f"page {n}", text)
        for n, text in enumerate(BAD_BODIES)
    ]
    for fetch_id in range(1, 5):
        for meter_id in METERS:
            last_page, start_time = random.randrange(6), random.choice(START_TIMES)
            for page_number in [*range(last_page + 1), random.randint(0, last_page)]:
                rows.append(
                    build_page(meter_id, fetch_id, page_number, last_page, start_time)
                )
    pages = [(n, *row) for n, row in enumerate(rows, -40)]
    pages += random.sample(pages, 20)
    random.shuffle(pages)
    return pages


def _measures(random: Random) -> list[float | None]:
    edge_cases = [None, 0.0, -4.0, 5.0, 20.0, 90.0, 400.0]
    return [
        _maybe_edge_case(random, 0.15, edge_cases, random.randrange(36, 44) / 4)
        for _ in range(3)
    ]


def _days(random: Random) -> list[tuple[int, date]]:
    return [
        (meter_id, start_time.date() + timedelta(days=random.randint(-25, 25)))
        for meter_id in METERS
        for start_time in random.sample(START_TIMES, random.randint(1, 4))
        for _ in range(random.choice([1, 60, 90]))
    ]


def _stored_days(random: Random) -> list[tuple]:
    return [
        (
            meter_id,
            _maybe_edge_case(random, 0.03, [None, date(1969, 12, 31)], day),
            *_measures(random),
        )
        for meter_id, day in _days(random)
    ]


def _stored_ymd(random: Random) -> list[tuple]:
    def generate_date_parts(day: date) -> tuple[int, int, int]:
        edge_cases = [
            (day.day, day.month, day.year),
            (2021, 2, 29),
            (31, 4, 2021),
            (999, 1, 1),
        ]
        edge_cases += [
            (1000, 1, 1),
            (1582, 10, 10),
            (2021, -1, 5),
            (2021, 0, 0),
            (2021, 1, 2021),
        ]
        return _maybe_edge_case(random, 0.2, edge_cases, (day.year, day.month, day.day))

    return [
        (meter_id, *generate_date_parts(day), *_measures(random))
        for meter_id, day in _days(random)
    ]


def _tariffs(random: Random) -> list[tuple]:
    times = ["00:30:00", "04:30:00", "23:30:00", "01:15:01", "00:00:00"] * 2
    times += [None, "24:00:00", "4:30:00", "04:30", "04:30:00 "]
    dates = [
        None,
        None,
        date(2020, 1, 1),
        date(2021, 3, 28),
        date(2021, 7, 1),
        date(2022, 1, 1),
    ]

    def random_price() -> float | None:
        return _maybe_edge_case(random, 0.15, [None], random.randrange(500, 3000) / 1e4)

    return [
        (
            name,
            random_price(),
            random_price(),
            *random.choices(times, k=2),
            *random.choices(dates, k=2),
            random_price(),
        )
        for name in ("Night", "Owl", "Flat", "Été")
        for _ in range(5)
    ]
