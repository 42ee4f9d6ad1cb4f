"""Edge-case input tables with many nulls, ties, boundary values, cycles and hot keys.

All data is synthetic, including the email addresses and the deliberately corrupted text.
"""

from datetime import date, datetime, timedelta, timezone
from random import Random

from hearthlog.schemas import CAREGIVERS, CARELOGS, COUNT, DATE, FLAG, TIME, Feed
from tests.support import utc_timestamp

SHARED_LOGIN_ID = "c0"

_CAREGIVER_IDS = [f"c{n}" for n in range(90)] + ["", "C1", "c1 ", "é", "𝒳", "ｚ"]
_WORKING_CAREGIVER_IDS = _CAREGIVER_IDS[1:8] + _CAREGIVER_IDS[-6:]
_LOG_IDS = [f"v{n}" for n in range(1200)] + ["", "v1 "]
_AGENCIES = ["big", "big", "big", "a1", "a2", "A1", "", None]
_MINUTES = [
    -600,
    -1,
    0,
    4.99,
    5,
    6,
    15,
    60,
    60,
    240,
    480,
    480,
    720,
    960,
    960.5,
    2400,
    2401,
]
_NOTES = [
    None,
    None,
    "",
    " \t",
    "OK",
    " ok ",
    "o\tk",
    "O  K",
    "ÖK",
    "öK",
    'a "b",\nc\\',
    "İ\r\nI",
]
_INVALID_TEXT_BY_TYPE = {
    TIME: ["2025", "09:00:00", "2025-02-30", "2025-03-01 25:00", "2025-03-01Z", " "],
    DATE: ["2025-13-01", "0000-01-01", "1/2/2025", "2025-03-01 10:00"],
    COUNT: ["12.5", "2147483648", "1e10"],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = Random(seed)
    ingestion_times = [
        utc_timestamp("2024-12-01"),
        utc_timestamp("2025-01-20"),
        utc_timestamp("2025-03-05"),
    ]

    def with_ingested_at(rows):
        return [{**row, "_ingested_at": rng.choice(ingestion_times)} for row in rows]

    def generate_feed_caregiver():
        keys = [SHARED_LOGIN_ID] * 8 + _WORKING_CAREGIVER_IDS + ["new1", "new2", None]
        return _generate_caregiver(rng, rng.choice(keys))

    def generate_feed_carelog(unknown_caregiver_ids=()):
        key = rng.choice(["v0", rng.choice(_LOG_IDS[:60]), f"n{rng.randrange(40)}"])
        carelog = _generate_carelog(rng, rng.choice([key] * 15 + [None]))
        return {
            **carelog,
            "caregiver_id": rng.choice(
                [carelog["caregiver_id"]] * 8 + [*unknown_caregiver_ids]
            ),
        }

    carelogs = [_generate_carelog(rng, key) for key in _LOG_IDS]
    duplicate_visit = {
        "caregiver_id": SHARED_LOGIN_ID,
        "agency_id": None,
        "clock_in_actual_datetime": utc_timestamp("2025-01-05 23:00"),
        "clock_out_actual_datetime": utc_timestamp("2025-01-06 07:00"),
    }
    for carelog in rng.sample(carelogs, len(carelogs) // 4):
        carelog.update(duplicate_visit)
    return {
        "stage_caregivers": with_ingested_at(
            _generate_caregiver(rng, key) for key in _CAREGIVER_IDS
        ),
        "stage_carelogs": with_ingested_at(carelogs),
        "caregiver_feed": _generate_raw_records(
            rng, CAREGIVERS, generate_feed_caregiver
        ),
        "carelog_feed": _generate_raw_records(
            rng, CARELOGS, lambda: generate_feed_carelog(["new1", "nobody"])
        ),
        "caregiver_csv": _generate_csv_records(
            rng, CAREGIVERS, generate_feed_caregiver
        ),
        "carelog_csv": _generate_csv_records(rng, CARELOGS, generate_feed_carelog),
    }


def _generate_caregiver(rng: Random, key: str | None) -> dict:
    choice = rng.choice
    email = f"user{rng.randrange(150)}@example.com"
    return {
        **dict.fromkeys(CAREGIVERS.fields),
        "caregiver_id": key,
        "franchisor_id": choice(["f1", "f1", "f2", "", None]),
        "agency_id": choice(_AGENCIES),
        "profile_id": choice([str(rng.randrange(100)), "", None]),
        "external_id": choice([str(rng.randrange(100)), "007", "", None, None, None]),
        "first_name": choice(["Zoë", 'A, "B"', "none", None]),
        "email": choice(
            ["none@example.com"] * 2 + [email, f" {email.upper()}", " ", None]
        ),
        "applicant": choice([True, False, None]),
        "birthday_date": choice(
            [date(1900, 1, 1), date(1, 1, 1), date(9999, 12, 31), None]
        ),
        "onboarding_date": choice(
            [date(2024, 11, 30), date(2025, 1, 1), date(2025, 2, 28), None]
        ),
        "location_name": choice(["East", "east", "West ", "", None]),
        "locations_id": choice(["0", "0", "l1", f"l{rng.randrange(40)}", "", None]),
        "applicant_status": choice(["hired", "hired", "", None]),
        "status": choice(["active"] * 4 + ["Active", "active ", "deactivated", None]),
    }


def _generate_carelog(rng: Random, key: str | None) -> dict:
    choice = rng.choice

    def maybe_null(value):
        return choice([value] * 9 + [None])

    # Cover the year boundary, a daylight saving transition, and week and shift boundaries.
    day_offset = choice([0, 1, 5, 6]) + 7 * choice([0, 1, 2, 3, 4, 5, 6, 8, 10, 11])
    scheduled_start = utc_timestamp(
        "2024-12-23",
        day_offset * 1440 + choice([0, 300, 359, 360, 1079, 1080, 1319, 1320, 1380]),
    )
    clock_in = scheduled_start + timedelta(
        minutes=choice([-10, 0, 0, 0, 10, 45]), microseconds=choice([0, 0, 0, 1])
    )
    duration = timedelta(minutes=choice(_MINUTES * 6 + [30_000]))
    is_missed = rng.random() < 0.1
    previous_id = f"v{int(key[1:]) - 1}" if key else None
    return {
        "carelog_id": key,
        "franchisor_id": choice(["f1", "f1", "f3", None]),
        "agency_id": choice([*_AGENCIES, "visits only"]),
        "caregiver_id": maybe_null(
            choice([SHARED_LOGIN_ID] * 9 + _WORKING_CAREGIVER_IDS)
        ),
        "parent_id": choice(
            [previous_id] * 3 + ["v5"] * 3 + [choice(_LOG_IDS), key, "?", "", None]
        ),
        "start_datetime": maybe_null(scheduled_start),
        "end_datetime": maybe_null(
            scheduled_start + timedelta(minutes=choice([-60, 0, 60, 480, 960]))
        ),
        "clock_in_actual_datetime": None if is_missed else maybe_null(clock_in),
        "clock_out_actual_datetime": (
            None if is_missed else maybe_null(clock_in + duration)
        ),
        "clock_in_method": choice(["2", "2", "02", None]),
        "clock_out_method": choice(["2", "2", "", None]),
        "status": choice(["1", None]),
        "split": choice([True, False, None]),
        "documentation": choice(_NOTES),
        "general_comment_char_count": choice(
            [None, -1, 0, 199] + [200, 201, 900, 2**31 - 1] * 3
        ),
    }


def _to_raw_row(rng: Random, feed: Feed, row: dict, corrupt: bool) -> dict:
    """Serialize a typed row using random source formats. If ``corrupt``, make one value invalid."""

    def format_value(value, data_type):
        if value is None:
            unparseable_values = {
                FLAG: ["yes", " true"],
                COUNT: ["NaN", "1e999", "1,024"],
            }.get(data_type, [])
            return rng.choice([None, "", "None", *unparseable_values])
        if data_type == TIME:
            return rng.choice(_format_timestamp_variants(value))
        if data_type == COUNT:
            return rng.choice([f"{value}", f"{value}.0", f" {value:+}e0 "])
        return (
            rng.choice([str(value), str(value).upper()])
            if data_type == FLAG
            else str(value)
        )

    raw_row = {
        name: format_value(row[name], data_type)
        for name, data_type in feed.fields.items()
    }
    if corrupt:
        name = rng.choice(
            [
                name
                for name, data_type in feed.fields.items()
                if data_type in _INVALID_TEXT_BY_TYPE
            ]
        )
        raw_row[name] = rng.choice(_INVALID_TEXT_BY_TYPE[feed.fields[name]])
    return raw_row


def _format_timestamp_variants(timestamp: datetime) -> list[str]:
    precision = "auto" if timestamp.second or timestamp.microsecond else "minutes"
    naive_timestamp = timestamp.replace(tzinfo=None)
    offset_timestamp = timestamp.astimezone(timezone(-timedelta(hours=3, minutes=30)))
    return [
        f" {naive_timestamp.isoformat(' ', precision)} ",
        f"{naive_timestamp.isoformat()}Z",
        offset_timestamp.isoformat("T", precision),
    ]


def _generate_received_at(rng: Random, export_no: int) -> datetime:
    return utc_timestamp("2025-02-20", 1440 * export_no + rng.choice([0, 0, 0, 1]))


def _generate_raw_records(rng: Random, feed: Feed, row_factory) -> list[dict]:
    """Generate interleaved records for eight exports, two of which are invalid."""
    records = []
    for arrival_no in rng.sample(range(-50, 1000), 320):
        export_no = rng.choice([0, 0, 0, 0, 1, 2, 3, 4, 5, 6, 7])
        row = row_factory()
        corrupt = not row[feed.key] or (export_no in (2, 5) and rng.random() < 0.2)
        metadata = {
            "export_id": 10 * export_no,
            "received_at": _generate_received_at(rng, export_no),
        }
        records.append(
            {
                "arrival_no": arrival_no,
                **metadata,
                **_to_raw_row(rng, feed, row, corrupt),
            }
        )
    return records


def _generate_csv_records(rng: Random, feed: Feed, row_factory) -> list[dict]:
    columns = list(feed.fields)

    def format_field(text):
        text = text or ""
        if text != text.strip(" \t") or set(text) & set(',"\r\n') or rng.random() < 0.1:
            text = '"' + text.replace('"', '""') + '"'
        return rng.choice([text] * 30 + [f" {text}\t"])

    def generate_export(header, n_rows=15, corrupt=False):
        rows = [row_factory() for _ in range(n_rows)]
        raw_rows = [
            _to_raw_row(rng, feed, row, corrupt or not row[feed.key]) for row in rows
        ]
        records = [
            header,
            *([raw_row.get(name, "extra") for name in header] for raw_row in raw_rows),
        ]
        return [",".join(map(format_field, record)) for record in records]

    exports = [
        generate_export(columns, n_rows=90),
        generate_export(rng.sample(columns, len(columns))),
        generate_export(["Status", *columns[1:-1], "extra", ""]),
        generate_export([name for name in columns if name != feed.key]),
        generate_export(columns, corrupt=True),
        [*generate_export(columns), "too,few"],
        [*generate_export(columns), 'cut,"off'],
        ['"broken"header', *generate_export(columns)[1:]],
        generate_export(columns, n_rows=0),
    ]
    return [
        {
            "export_id": 100 + export_no,
            "record_no": 3 * index + export_no - 2,
            "received_at": _generate_received_at(rng, export_no),
            "csv_text": text,
        }
        for export_no, records in enumerate(exports)
        for index, text in enumerate(records)
    ]
