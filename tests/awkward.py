"""Synthetic banking test data covering ties, boundary cases and malformed records."""

from datetime import date, datetime, timedelta
from random import Random

from tests.builders import at, make_txn
from tillwatch.sources.landing import CSV_HEADER

ACCOUNTS = ["A", "A", "A", "B", "C", "D", "E", "F", "a", "A ", "Ａ", "\U0001d400"]
CUSTOMERS = ["C1", "C1", "C2", "C3", "C4", "c1", "C9"]
CITIES = [
    *["Elm", "Elm", " ELM ", "Åby", "ÅBY", "Aby"],
    *["", " ", None, 'a,"b"\\', "x\r\ny", '""', "#"],
]
TYPES = ["Payment", "deposit"]
STATUSES = ["success", "SUCCESS", "Failed", "pending"]
AMOUNTS = [
    *[
        10.0,
        10.0,
        10.0,
        20.5,
        33.33,
        1.005,
        2.675,
        0.005,
        100_000.0,
        100_000.01,
        101_000.0,
    ],
    *[
        333_333.33,
        333_333.34,
        500_000.0,
        500_000.01,
        1_000_000.0,
        1_000_000.004,
        1_000_000.005,
    ],
]
EDGE_CASE_AMOUNTS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    -0.0,
    0.004,
    -5.0,
    1e15,
    1e22,
]
EDGE_CASE_TIMESTAMPS = [
    *[
        None,
        "",
        "soon",
        "2025-02-30 10:00:00",
        "2025-1-2 3:04:05",
        "2025-01-02 24:00:00",
    ],
    *["2025-01-02 23:59:60", "2025-01-02T10:00:00", " 2025-01-02 10:00:00"],
    "2025-01-02 10:00:00\n",
    *[
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "1582-10-10 02:00:00",
        "1969-12-31 23:59:59",
    ],
    *["1970-01-01 00:00:00", "9999-12-31 23:59:59"],
]
DAYS = [
    *[datetime(2024, 12, 5), datetime(2024, 12, 23), datetime(2024, 12, 30)],
    *[
        datetime(2024, 12, 31),
        datetime(2025, 1, 2),
        datetime(2025, 1, 3),
        datetime(2025, 1, 6),
    ],
]
# Seconds from midnight, chosen so that many pairs fall on a window boundary or one second past it.
OFFSETS = [
    -3601,
    -3600,
    -301,
    -300,
    -61,
    -60,
    -1,
    0,
    0,
    1,
    60,
    240,
    300,
    1800,
    2101,
    3600,
    18000,
]
DELAYS = [0, 0, 0, 0.5, 60, 600, 3600, 3601, 7200, 7200.5, 86400, -1, -20000]

HEADER = ",".join(CSV_HEADER)
CSV_LINE_TEMPLATE = "t1,2025-01-02 10:00:00,C1,A,B,{},Payment,WEB,success,{}"


def tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    transactions = _generate_transactions(rng)
    return {
        "raw_transactions": transactions,
        "landing_files": _generate_uploads(),
        "customer_master": [
            ("C1", "One", 30, "Elm", "basic", date(2020, 1, 1), True),
            ("C2", None, None, None, None, None, None),
            ("C5", " FIVE ", 999, "", "PLUS", None, False),
            ("c1", "Other", -1, "elm", "plus", None, False),
        ],
        "customer_updates": _generate_updates(rng),
        "account_master": [
            ("A", "C1", "everyday", "XXA", date(2024, 12, 31)),
            ("B", None, "EVERYDAY", "xxa", None),
            ("C", "C7", None, None, date(2020, 1, 1)),
            ("unused", "C2", "wallet", "XXB", None),
        ],
        "fraud_reviews": [
            (
                review_id,
                row["transaction_id"] or "none",
                at(0, rng.choice(DAYS)),
                verdict,
            )
            for review_id, row in enumerate(rng.choices(transactions[:300], k=400))
            for verdict in [rng.choice([True, False, False, None])]
        ],
        "bank_holidays": [(date(2024, 12, 31), None), (date(2024, 12, 31), "Eve")] * 2,
    }


def _generate_transactions(rng: Random) -> list[dict]:
    def maybe_corrupt(value, edge_cases: list):
        return rng.choice(edge_cases) if rng.random() < 0.04 else value

    rows = []
    for i in range(1200):
        event_time = at(rng.choice(OFFSETS), rng.choice(DAYS))
        # Spread a third of the rows over many low-volume accounts to form sparse chains and cycles.
        accounts = ACCOUNTS if i % 3 else [f"Q{n}" for n in range(150)]
        rows.append(
            make_txn(
                maybe_corrupt(
                    maybe_corrupt(event_time, EDGE_CASE_TIMESTAMPS),
                    EDGE_CASE_TIMESTAMPS,
                ),
                transaction_id=maybe_corrupt(f"T{i}", [None, "", " ", "#1", "T1"]),
                customer_id=maybe_corrupt(rng.choice(CUSTOMERS), [None, ""]),
                account_from=maybe_corrupt(rng.choice(accounts), [None, ""]),
                account_to=maybe_corrupt(rng.choice(accounts), [None, ""]),
                amount=maybe_corrupt(rng.choice(AMOUNTS), EDGE_CASE_AMOUNTS),
                transaction_type=maybe_corrupt(rng.choice(TYPES), [None, "", "DÉBIT"]),
                channel=maybe_corrupt(
                    rng.choice(["web", "ATM", "Mobile"]), [None, "", " web"]
                ),
                status=maybe_corrupt(rng.choice(STATUSES), [None, "x"]),
                city=rng.choice(CITIES),
                landed_at=at(rng.choice(DELAYS), event_time),
            )
        )
    for row in rng.choices(rows, k=500):
        overrides = rng.choice(
            [{}, {}, {"status": "success"}, {"status": "failed"}, {"status": "pending"}]
            + [
                {name: rng.choice(rows)[name]}
                for name in ("amount", "txn_timestamp", "city")
            ]
        )
        delay = rng.choice([0, 0, -60, 60, 86400, 86401, 40 * 86400])
        rows.append(row | overrides | {"landed_at": at(delay, row["landed_at"])})
    baseline_rows = [
        make_txn(at(n, DAYS[0]), account_from="S", amount=1e6 + n % 2)
        for n in range(10)
    ]
    spike_rows = [
        make_txn(DAYS[0] + timedelta(days), account_from="S", amount=1.1e6)
        for days in (28, 29)
    ]
    return rows + baseline_rows + spike_rows


def _generate_updates(rng: Random) -> list[dict]:
    rows = [
        {
            "update_id": update_id,
            "customer_id": rng.choice(["C1", "C1", "C2", "C3", "C4"]),
            "changed_at": at(rng.choice([0, 0, 0.5, 60]), rng.choice(DAYS)),
            "is_deleted": rng.random() < 0.25,
            "full_name": f"Name {update_id}",
            "city": rng.choice(["Elm", "Elm", None]),
            "account_tier": rng.choice(["basic", "basic", "BASIC", None]),
            "is_active": rng.choice([True, True, None]),
        }
        for update_id in range(80)
    ]
    return rows + rows[::7]


def _generate_uploads() -> list[tuple[str, str]]:
    # Deliberately corrupted CSV text.
    amounts = [
        "5",
        " 5.0 ",
        "2.5e3",
        ".5",
        "5.",
        "+7",
        "-7",
        "17.005",
        '"1,250.00"',
        '"12"',
        "",
    ]
    amounts += [
        "n/a",
        "NaN",
        "Inf",
        "-Inf",
        "Infinity",
        "-Infinity",
        "inf",
        "5d",
        "0x1p3",
        " ",
    ]
    cities = ['"a, ""b"""', '"back\\"', "a\\b", " padded ", '""', 'in"side', "Åby"]
    cities += ["x,surplus", "x,", '"' + 'long, ""text"" ' * 2000 + '"']
    valid_line = CSV_LINE_TEMPLATE.format(5, "Elm")
    incomplete_lines = ",\nt2,,C1,A,B,5,,atm,failed\n,,,,,,,,,"
    contents_by_path = {
        "2025/01/02/10/amounts.csv": "\n".join(
            [HEADER, *(CSV_LINE_TEMPLATE.format(a, "Elm") for a in amounts)]
        ),
        "2025/01/02/10/cities.csv": "\r\n".join(
            [HEADER, *(CSV_LINE_TEMPLATE.format(5, c) for c in cities), ""]
        ),
        "2025/01/02/11/empty.csv": "",
        "2025/01/02/11/empty again.csv": "",
        "2025/01/02/11/header.csv": HEADER.upper(),
        "2025/01/02/11/header again.csv": HEADER.upper(),
        "2025/01/02/12/marked.csv": f"\ufeff\n \t\r\n{HEADER}\r{valid_line}\r\r{HEADER}\r  \r#{valid_line}",
        "2025/01/02/12/headless.csv": f"{valid_line}\n{valid_line}\n{incomplete_lines}\n {valid_line}",
        "2025/01/02/12/quoted.csv": '"'
        + HEADER.replace(",", '","')
        + f'"\n{valid_line}',
        "2025/01/02/12/wide.csv": f"{HEADER},\n{valid_line}" + ",x" * 30_000,
        "top.csv": f" {HEADER}\n{valid_line}\n",
        "_hidden/.odd [1]:é*.txt": f" {HEADER}\n{valid_line}\n",
        "../key=value/copy": f" {HEADER}\n{valid_line}\n",
    }
    return list(contents_by_path.items())
