"""Generate small, seeded source tables with far more data quality issues than real exports.

Values are drawn from short lists, so ties, duplicates and boundary cases are common. Keys are skewed: a third of
the rows share one order id, one driver and one phone. All data is synthetic, and much is deliberately corrupted.
"""

import csv
import io
import unicodedata
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from fareline.functions.cleaning import MISSING_TOKENS
from fareline.sources.layouts import MAPPING, ORDERS, ExportLayout
from tests.rows import write_tables

CITIES = (
    "Đà Nẵng",
    "TP. ĐÀ NẴNG",
    "tỉnh QUẢNG NAM",
    "Quảng Nam - Đà Nẵng",
    "đà nẵng\n",
    "Đà Nẵng",
    "Quảng Nam",
    unicodedata.normalize("NFD", "Đà Nẵng"),
    "Ðà Nẵng",
    "Da \u3000Nang",
    "Quảng\u00a0Nam",
    "Mây Ngàn",
    "",
    None,
)
STATUSES = (
    ("COMPLETED",) * 6
    + ("CANCELLED",) * 3
    + ("completed", "IN_PROGRESS", "FINDING_DRIVER", "")
)
INVALID_TIMESTAMPS = (
    "",
    "2026-02-30 10:00:00",
    "2026-03-01 24:00:00",
    "2026-03-01 10:00:60",
    "2026-03-01T10:00:00",
    "2026-03-01",
    "2026-03-01 10:00:00.5",
    "01/03/2026 10:00",
    "2026-03-01  10:00:00",
    "2026-03-01 10:00:00\n",
    "02026-03-01 10:00:00",
    "2026-003-01 10:00:00",
    "2026-03-01 10:00:00Z",
    "２０２６-03-01 10:00:00",
)
DAYS = (
    date(226, 3, 2),
    date(2025, 12, 31),
    date(2026, 2, 16),
    date(2026, 2, 22),
    date(2026, 2, 23),
    date(2026, 3, 1),
    date(2026, 3, 2),
    date(2026, 3, 8),
    date(2026, 3, 15),
    date(2026, 3, 16),
)
SECONDS_OF_DAY = (
    0,
    1,
    900,
    1800,
    1801,
    2701,
    5401,
    9002,
    17_999,
    18_000,
    39_600,
    79_200,
    85_500,
    86_399,
)
AMOUNTS = (
    "0",
    "0.000000001",
    "12.5",
    "999.999999999",
    "1049.999999999",
    "-5000",
    "24000",
    "24000",
    "999950",
    "1250000000",
    "123456789012345678.123456789",
)
DIRTY_AMOUNTS = (
    " 24,000 ",
    "24.000",
    "1e3",
    "2.5E-4",
    "inf",
    "5f",
    "1e40",
    ".5",
    "5.",
    "+7",
    "-",
    ", 5",
    "1,2,3",
    "１２",
    "0.0000000005",
    "-0.0000000015",
    "0x10",
    "\u30001\t",
    "None",
)
WARDS = tuple(f"Ward {number}" for number in range(9))


def write_edge_case_tables(folder: Path, seed: int = 7, size: int = 400) -> str:
    """Write all source tables, with `size` raw order rows."""
    random = Random(seed)
    return write_tables(
        folder,
        raw_orders_all=_add_duplicates(
            random, [_random_order(random, size) for _ in range(size)]
        ),
        raw_mapping_all=_add_duplicates(
            random, [_random_mapping_row(random, size) for _ in range(size)]
        ),
        order_feed=_make_feed(
            random, ORDERS, [_random_order(random, size) for _ in range(size // 2)]
        ),
        mapping_feed=_make_feed(
            random,
            MAPPING,
            [_random_mapping_row(random, size) for _ in range(size // 2)],
        ),
        csv_exports=[
            {"file_path": path, "record_no": record_no, "record_text": text}
            for path, records in generate_edge_case_files(random, size).items()
            for record_no, text in enumerate(records)
        ],
        driver_info=[_random_driver_profile(random, i) for i in range(size)],
        shift_registration=_add_duplicates(
            random, [_random_registration(random, i) for i in range(size // 4)]
        ),
        shift_data=[
            {
                "shift_code": code,
                "shift_name": code,
                "start_hour": start,
                "end_hour": end,
            }
            for code, start, end in (
                ("EARLY", 5, 11),
                ("NIGHT", 22, 5),
                ("LATE", 11, 0),
                ("ALL_DAY", 5, 5),
            )
        ],
        hex_code=[
            {
                "hex_id": f"h{9 - i}",
                "ward": ward,
                "province": f"P{i // 5}",
                "hex_q": q,
                "hex_r": r,
            }
            for i, (ward, (q, r)) in enumerate(
                zip(
                    (*WARDS[:7], "Unvisited"),
                    (
                        (0, 0),
                        (1, -1),
                        (2, -1),
                        (2, -1),
                        (1, 1),
                        (9, 9),
                        (9, 10),
                        (0, 1),
                    ),
                )
            )
        ],
        price_rules=[_random_price_rule(random, i) for i in range(size)],
        trial_requests=_add_duplicates(
            random, [_random_trial_request(random, i) for i in range(size)]
        ),
    )


def generate_edge_case_files(random: Random, size: int) -> dict[str, list[str]]:
    """Return CSV records keyed by relative file path, covering all header and line ending variants."""
    exports = {}
    for layout, make_row in ((ORDERS, _random_order), (MAPPING, _random_mapping_row)):
        headers = {
            "plain.csv": layout.headers,
            "Z [1] {a+b} 100%.csv": [f" {header}\u00a0" for header in layout.headers],
            "đảo thứ tự.csv": random.sample(layout.headers, len(layout.headers)),
            "extra.csv": [
                "Note\nfrom staff",
                *layout.headers[:5],
                layout.headers[1],
                "",
            ],
            "no ids.csv": ["Order Id", *layout.headers[1:3]],
            "plain.csv.bak": layout.headers,
            "old.csv/inside.csv": layout.headers,
        }
        for name, header in headers.items():
            rows = [
                _corrupt_row(random, layout, make_row(random, size // 8))
                for _ in range(size // 12)
            ]
            exports[f"{layout.folder}/{name}"] = _make_csv_records(
                random, layout, header, _add_duplicates(random, rows)
            )
        exports[f"{layout.folder}/empty.csv"] = [",".join(layout.headers)]
    exports["held/damaged.csv"] = [
        "a,b",
        "1,2,",
        "1",
        '"1,2"',
        '"x""\n,",2\r',
        "",
        "1,2,",
    ]
    return exports


def _make_csv_records(
    random: Random, layout: ExportLayout, header: Sequence[str], rows: Sequence[dict]
) -> list[str]:
    header_to_column = dict(zip(layout.headers, layout.columns))
    line_ending = random.choice(("", "\r"))

    def format_record(fields: Sequence[str | None]) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=random.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n") + line_ending

    records = [random.choice(("", "\ufeff")) + format_record(header)]
    for row in rows:
        fields = [
            row.get(header_to_column.get(name.strip()), random.choice(("x", "NA", "")))
            for name in header
        ]
        records.append(
            format_record(
                fields[: random.randrange(len(fields))]
                if random.random() < 0.15
                else fields
            )
        )
    return records


def _skewed_choice(random: Random, hot_key: str, other_keys: Sequence[str]) -> str:
    return hot_key if random.random() < 1 / 3 else random.choice(other_keys)


def _random_order_id(random: Random, size: int) -> str:
    return _skewed_choice(
        random, "HOT", ["", "", "a1", "Ａ1", "😀", *(f"A{i}" for i in range(size // 3))]
    )


def _random_driver_id(random: Random) -> str:
    return _skewed_choice(random, "FLEET", ("", "0001", "D1", "D2", "D3", "d3", "D4"))


def _random_timestamp_string(random: Random, ts: datetime) -> str:
    unpadded = f"{ts.year}-{ts.month}-{ts.day} {ts.hour}:{ts.minute}:{ts.second}"
    return random.choices(
        (str(ts), unpadded, random.choice(INVALID_TIMESTAMPS)), (8, 1, 1)
    )[0]


def _address(random: Random) -> str:
    ward = _skewed_choice(random, WARDS[0], WARDS)
    return random.choice(
        (f"Market, {ward}",) * 5
        + (f'"Gate 2",\r\nback\\side 🛵,\u00a0{ward} ', ward, "Market,", "")
    )


def _random_order(random: Random, size: int) -> dict:
    created_at = datetime.fromordinal(random.choice(DAYS).toordinal()) + timedelta(
        seconds=random.choice(SECONDS_OF_DAY)
    )
    completed_at = created_at + timedelta(
        seconds=random.choice((-60, 0, 1, 1, 899, 900, 900, 3600, 100_000))
    )
    pickup_address = _address(random)
    is_high_cancellation_ward = any(
        ward in pickup_address for ward in WARDS[1:4] + WARDS[6:]
    )
    return {
        "order_id": _random_order_id(random, size),
        "sap_contract_type": random.choice(("", "Toàn thời gian", "Bán thời gian")),
        "sap_id": _random_driver_id(random),
        "status": (
            "CANCELLED"
            if is_high_cancellation_ward and random.random() < 0.4
            else random.choice(STATUSES)
        ),
        "service_type": random.choice(("RIDE", "DELIVERY")),
        "service_name": random.choice(("Bike", "Bike", "bike", "")),
        "create_time": _random_timestamp_string(random, created_at),
        "order_time": _random_timestamp_string(
            random, created_at + timedelta(seconds=random.choice((0, 0, 0, 0, 30, -5)))
        ),
        "completed_time": _random_timestamp_string(random, completed_at),
        "pickup_city": random.choice(CITIES),
        "pickup_address": pickup_address,
        "dropoff_address": _address(random),
        "payment_method": _skewed_choice(random, "Cash", ("cash", "", "Ví", "Card")),
        "total_fee_display": random.choice(AMOUNTS),
        "total_pay_display": random.choice(AMOUNTS),
        "store_name": random.choice(("", "", "Tiệm 😀")),
    }


def _random_mapping_row(random: Random, size: int) -> dict:
    return {
        "order_id": _random_order_id(random, size),
        "platform": random.choice(("iOS", "Android", "")),
        "customer_phone_number": _skewed_choice(
            random, "0000", ("", "0001", "1", "0002", "0003", "0004")
        ),
        "discount": random.choice(AMOUNTS),
        "tip_amount": random.choice(AMOUNTS[:3]),
        "cancel_reason": random.choice(
            ("", "", "system_partner", "Zebra", "ﬁne", "😀", 'said "no"\\\n' * 40)
        ),
        "cancel_key": random.choice(("", "TECHNICAL", "PERSONAL")),
        "cancel_by": random.choice(("", "", "SYSTEM", "CUSTOMER", "system")),
    }


def _corrupt_row(random: Random, layout: ExportLayout, row: dict) -> dict:
    def corrupt_value(column: str, value: str | None) -> str | None:
        if column in layout.amounts:
            return random.choice((*DIRTY_AMOUNTS, None, "NA"))
        dirty_values = (
            f" {value}\u00a0",
            f"{value}.0",
            f"{value} .0\t",
            f"{value}.0.0",
            " NA ",
            " nan.0",
            "None",
            "nan .0",
        )
        return random.choice((*dirty_values, None, random.choice(MISSING_TOKENS)))

    error_rates = {column: 0.4 if column in layout.amounts else 0.1 for column in row}
    return row | {
        column: corrupt_value(column, value)
        for column, value in row.items()
        if random.random() < error_rates[column]
    }


def _make_feed(
    random: Random, layout: ExportLayout, rows: Sequence[dict]
) -> list[dict]:
    records = _add_duplicates(
        random, [_corrupt_row(random, layout, row) for row in rows]
    )
    return [
        row
        | {
            "record_id": record_id,
            "exported_at": datetime(
                2026, 3, 9 + random.randrange(4), 0, random.choice((0, 15, 45))
            ),
        }
        for row, record_id in zip(
            records, random.sample(range(-50, 10**6), len(records))
        )
    ]


def _random_driver_profile(random: Random, record_id: int) -> dict:
    updated_at = datetime.fromordinal(random.choice(DAYS[2:]).toordinal()) + timedelta(
        seconds=random.choice(SECONDS_OF_DAY), microseconds=random.choice((0, 0, 1))
    )
    return {
        "record_id": record_id,
        "sap_id": _random_driver_id(random).replace("D4", "D5"),
        "updated_at": None if random.random() < 0.1 else updated_at,
        "contract_type": random.choice(("Toàn thời gian", "Bán thời gian", None)),
        "depot": random.choice(("North", "South", None)),
        "hired_on": None,
    }


def _random_registration(random: Random, registration_id: int) -> dict:
    return {
        "registration_id": registration_id,
        "sap_id": random.choice(
            (_random_driver_id(random), _random_driver_id(random), "D9", None)
        ),
        "shift_date": random.choice((*DAYS, date(2026, 3, 3), None)),
        "shift_code": random.choice(
            ("EARLY", "NIGHT", "LATE", "ALL_DAY", "early", None)
        ),
        "registered_at": None,
    }


def _random_trial_time(random: Random) -> datetime:
    return datetime(2026, 4, 1 + random.randrange(3)) + timedelta(
        seconds=random.choice(SECONDS_OF_DAY)
    )


def _random_price_rule(random: Random, rule_id: int) -> dict:
    return {
        "rule_id": rule_id,
        "ward": _skewed_choice(random, WARDS[0], WARDS),
        "hour_start": _random_trial_time(random),
        "lever": random.choice(("SURCHARGE", "DISCOUNT", "DRIVER_BONUS", None)),
        "percent": random.choice((20, 20, 0, 100, None)),
        "holdout": random.choice((True, False, False, None)),
    }


def _random_trial_request(random: Random, request_id: int) -> dict:
    requested_at = _random_trial_time(random)

    def random_event_time() -> datetime | None:
        offset_seconds = random.choice(
            (None, None, -3600, 0, 59.999999, 60, 60, 121, 90_000)
        )
        return (
            None
            if offset_seconds is None
            else requested_at + timedelta(seconds=offset_seconds)
        )

    return {
        "request_id": request_id,
        "ward": _skewed_choice(random, WARDS[0], (*WARDS, "ward 1", None)),
        "service_name": random.choice(("Bike", "Bike", "bike", None)),
        "requested_at": None if random.random() < 0.1 else requested_at,
        **{
            column: random_event_time()
            for column in ("matched_at", "picked_up_at", "cancelled_at")
        },
        "cancel_by": random.choice(
            ("CUSTOMER", "CUSTOMER", "customer", "DRIVER", None)
        ),
    }


def _add_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows = rows + random.choices(rows, k=len(rows) // 5)
    random.shuffle(rows)
    return rows
