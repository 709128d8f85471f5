"""Generators for small tables covering the edge cases their schemas allow.

All data is synthetic, including the malformed text and ciphertext. Each table is skewed so that one
hot key holds about a third of the rows. Values cover every boundary, and timestamps span midnight
and the start of daylight saving time in New York.
"""

import math
import random
from datetime import datetime, timedelta

from ledgerlens.queries.protection import sample_key
from ledgerlens.schema import SENSITIVE_COLUMNS, TRANSACTION_SCHEMA
from tests.aes import encrypt_cell

START = datetime(2024, 3, 9, 22)
NAN = math.nan

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "Online",
    "online ",
    "caf\xe9",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "～",
    "😀",
    "x" * 3000,
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2024",
        "2024-3",
        "2024-3-9",
        " 2024-03-10\t",
        "2024-03-10T01:00:00",
        "2024-03-11 noon",
        "1969-12-31",
    ),
    *(
        "2024-02-30",
        "0000-00-00",
        "05/01/2024",
        "+2024-03-10",
        "12024-03-10",
        "2024-03-10x",
        "2024-03T",
        "today",
    ),
]
EDGE_CASE_TIMES = [
    None,
    "",
    "9:05",
    "24:00:00",
    "12:60:00",
    "12:00:60",
    " 12:00:00",
    "12:00:00\n",
    "00:00:00",
    "23:59:59",
]
EDGE_CASE_AMOUNTS = [
    None,
    NAN,
    0.0,
    -0.0,
    -1.0,
    -0.5,
    -2.0,
    1e7,
    -1e7,
    1e7 + 0.01,
    -1e7 - 0.01,
]
EDGE_CASE_CELLS = [
    *(
        "",
        '""',
        "NA",
        "N/A",
        "null",
        "NaN",
        "nan",
        "7.0",
        "+7",
        "-0",
        " 7",
        "7 ",
        "1e3",
        ".5",
        "5.",
        "1d",
        "inf",
    ),
    *(
        '"1,234.50"',
        '"12"',
        "2147483647",
        "2147483648",
        "9223372036854775808",
        "٧",
        "#7",
        "a\\b",
    ),
]
ROLES = [None, "admin", "analyst", "viewer", "Admin", "viewer ", "guest", "idle"]
OPERATIONS = [None, "read", "write", "decrypt", "export", "delete", "READ"]


def generate_tables(spark) -> dict[str, list[dict]]:
    rng = RandomSampler(7)
    return {
        "bank_transactions": transactions(rng),
        "transaction_feed": generate_feed(rng),
        "export_lines": generate_csv_lines(rng),
        "score_log": scores(rng),
        "encrypted_archive": generate_encrypted_archive(rng, spark),
        "access_requests": generate_access_requests(rng),
        "role_assignments": generate_role_assignments(rng),
        "role_grants": [
            {
                "role_name": "admin",
                "permissions": ["read", "write", "decrypt", "export"],
            },
            {"role_name": "viewer", "permissions": ["read"]},
            {
                "role_name": "analyst",
                "permissions": ["export", "decrypt", None, "export"],
            },
            {"role_name": "idle", "permissions": []},
        ],
        "quality_rules": rules(),
    }


class RandomSampler(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def hot(self, hot_key, other_key):
        return hot_key if self.random() < 1 / 3 else other_key

    def time(self, days=3, step=60):
        """Return a random timestamp aligned to ``step`` seconds, so gaps often equal a threshold exactly."""
        return START + timedelta(seconds=step * self.randrange(days * 86_400 // step))


def generate_transaction(rng: RandomSampler, event_time: datetime) -> dict:
    amount = round(rng.lognormvariate(5, 1.5), 2)
    score = rng.randint(300, 850)
    is_fraud = int(rng.random() < (0.6 if score < 400 else 0.03))
    return {
        "transaction_id": rng.mostly(
            f"T{rng.randrange(4000)}", [None, "", "UNKNOWN", "t1", "T1 "], 0.05
        ),
        "customer_id": rng.mostly(
            rng.hot("BUSY", f"C{rng.randrange(40)}"), [None, "", "busy"], 0.05
        ),
        "transaction_date": rng.mostly(f"{event_time:%Y-%m-%d}", EDGE_CASE_DATES),
        "transaction_time": rng.mostly(f"{event_time:%H:%M:%S}", EDGE_CASE_TIMES),
        "account_type": rng.mostly(
            rng.choice(["savings", "salary"]), EDGE_CASE_STRINGS, 0.05
        ),
        "transaction_type": rng.choice(["transfer", "card_payment", "reversal"]),
        "transaction_amount": rng.mostly(amount, EDGE_CASE_AMOUNTS),
        "transaction_direction": rng.choice(["debit", "credit", None]),
        "account_balance": rng.mostly(
            round(rng.gauss(900, 700), 2), [None, NAN, -1.0, 0.0]
        ),
        "merchant_category": rng.mostly(
            rng.choice(["fuel", "home, garden"]), EDGE_CASE_STRINGS, 0.05
        ),
        "state": rng.hot("North", f"S{rng.randrange(400)}"),
        "credit_score": rng.mostly(score, [None, -1, 0, 850, 851]),
        "has_loan": 1,
        "loan_type": None,
        "emi_amount": rng.choice([None, NAN]),
        "transaction_status": rng.choice(["success", "failed"]),
        "channel": rng.mostly(
            rng.choice(["online", "offline", "mobile", "atm", "phone"]),
            EDGE_CASE_STRINGS,
        ),
        "kyc_status": rng.choice(["verified", "pending", None]),
        "is_fraud": rng.mostly(is_fraud, [None, None, 2]),
        "transaction_hour": rng.mostly(event_time.hour, [None, -1, 5, 6, 22, 23, 24]),
    }


def transactions(rng: RandomSampler) -> list[dict]:
    rows = [
        generate_transaction(rng, rng.time(days=rng.choice([3, 3, 200])))
        for _ in range(4000)
    ]
    duplicate = {
        **generate_transaction(rng, START),
        "transaction_id": "COPIED",
        "customer_id": "BUSY",
        "is_fraud": 0,
    }
    duplicate |= {"transaction_date": "2024-03-10", "transaction_time": "02:30:00"}
    rows += (
        [duplicate] * 2000
        + rng.sample(rows, 100)
        + [dict.fromkeys(TRANSACTION_SCHEMA)] * 2
    )
    rng.shuffle(rows)
    return rows


def generate_feed(rng: RandomSampler) -> list[dict]:
    rows = []
    for delivery_id in rng.sample(range(10_000), 1500):
        event_time = rng.time(days=2, step=300)
        delay = rng.choice([-60, 0, 0, 0, 3600, 86_400, 86_400.000001, 200_000])
        row = generate_transaction(rng, event_time)
        row["transaction_id"] = rng.hot("COPIED", row["transaction_id"])
        row["merchant_category"] = rng.mostly(row["merchant_category"], ["crypto"])
        rows.append(
            {
                "delivery_id": delivery_id,
                "received_at": event_time + timedelta(seconds=delay),
                **row,
            }
        )
    return rows


def generate_csv_lines(rng: RandomSampler) -> list[dict]:
    names = list(TRANSACTION_SCHEMA)

    def generate_line(columns, edge_case_rate):
        row = generate_transaction(rng, rng.time()) | {"transaction_time": "10:00:00"}
        cells = [
            "" if row[name] is None else str(row[name]).replace("nan", "NaN")
            for name in columns
        ]
        cells = [f'"{cell}"' if "," in cell else cell for cell in cells]
        cells = [rng.mostly(cell, EDGE_CASE_CELLS, edge_case_rate) for cell in cells]
        return ",".join(
            rng.mostly(
                cells,
                [
                    cells[:3],
                    [*cells, "extra", '"a,b"'],
                    columns,
                    ["END"],
                    [" \t"],
                    [""],
                ],
                edge_case_rate,
            )
        )

    def generate_file(columns, n_records, edge_case_rate=0.0, header=None):
        return [
            header or ",".join(columns),
            *[generate_line(columns, edge_case_rate) for _ in range(n_records)],
        ]

    files = {
        "large.csv": generate_file(names, 1500, 0.05),
        "clean.csv": generate_file(names, 300),
        "late header.csv": ["", "  ", *generate_file(names, 40)],
        "quoted+header.csv": generate_file(
            names, 40, header=",".join(f'"{name}"' for name in names)
        ),
        "reordered.csv": generate_file(names[::-1], 200),
        "renamed.csv": generate_file(
            names, 50, header=",".join(names).replace("is_fraud", "fraud")
        ),
        "narrow.csv": ["transaction_amount,,is_fraud", "1,2,0.5", "3", "4,5,1,6"],
        "header_only.csv": generate_file(names, 0),
        "blank.csv": ["", " "],
    }
    rows = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    rng.shuffle(rows)
    return rows


def scores(rng: RandomSampler) -> list[dict]:
    rows = []
    for score_id in rng.sample(range(100_000), 5000):
        model = rng.choice(
            ["fine", "fine", "coarse", "crowded", "Fine", "no_fraud", "one_fraud"]
        )
        is_fraud = int(rng.random() < 0.2 and not model.endswith("_fraud"))
        score = min(1.0, rng.random() * 0.8 + 0.3 * is_fraud)
        score = {"coarse": round(score * 20) / 20, "crowded": score**8 * 1e-9}.get(
            model, score
        )
        rows.append(
            {
                "score_id": score_id,
                "model_name": model,
                "scored_at": rng.time(days=9, step=21_600),
                "transaction_id": rng.mostly(
                    rng.hot("COPIED", f"T{rng.randrange(1500)}"), [None, "", "nowhere"]
                ),
                "customer_id": rng.choice([None, "BUSY"]),
                "score": rng.mostly(
                    score,
                    [None, NAN, -0.1, 1.1, 0.0, -0.0, 1.0, 0.5, 0.15, 0.07, 0.29, 0.57],
                ),
                "is_fraud": rng.mostly(is_fraud, [None, 2], 0.05),
            }
        )
    edge_cases = [
        ("one_fraud", 0.4, 1),
        ("all_fraud", 0.9, 1),
        ("never_usable", None, 1),
    ]
    for i, (model, score, is_fraud) in enumerate(edge_cases, start=1):
        rows.append(
            {
                **rows[0],
                "score_id": -i,
                "model_name": model,
                "score": score,
                "is_fraud": is_fraud,
            }
        )
    return rows


def generate_encrypted_archive(rng: RandomSampler, spark) -> list[dict]:
    reused_iv = rng.randbytes(16)
    edge_cases = [
        b"",
        b"NaN",
        b"7.0",
        b"7\n",
        b" 7",
        b"1e3",
        b"2147483648",
        b"Infinity",
        b"\xff\xfe",
        b"1" * 70,
    ]

    def generate_cell(version):
        plaintext = rng.mostly(str(rng.randint(-900, 900)).encode(), edge_cases, 0.25)
        key = rng.mostly(sample_key(version or 1), [b"lost" * 8], 0.05)
        encrypted = encrypt_cell(
            spark, plaintext, key, rng.mostly(rng.randbytes(16), [reused_iv], 0.1)
        )
        corruptions = [
            {"iv": None},
            {"ciphertext": None},
            {"ciphertext": ""},
            {"ciphertext": "<redacted>"},
            {"ciphertext": encrypted["ciphertext"][:12]},
            {"ciphertext": encrypted["ciphertext"].rstrip("=")},
            {"ciphertext": encrypted["ciphertext"] + "\n"},
            {"iv": encrypted["iv"][:16]},
            {"iv": encrypted["iv"][:4] + " " + encrypted["iv"][5:]},
        ]
        return rng.mostly(
            encrypted,
            [None, None, *[encrypted | corruption for corruption in corruptions]],
        )

    rows = []
    for record_id in range(300):
        version = rng.mostly(rng.choice([1, 2]), [None, 3, 9])
        row = generate_transaction(rng, rng.time(days=90)) | {
            "is_fraud": rng.choice([0, 1, 1, None])
        }
        rows.append(
            {
                **row,
                "record_id": record_id,
                "key_version": version,
                **{n: generate_cell(version) for n in SENSITIVE_COLUMNS},
            }
        )
    return [
        *rows,
        {"record_id": 300, "key_version": 1},
        {"record_id": 301, "key_version": None},
    ]


def generate_access_requests(rng: RandomSampler) -> list[dict]:
    rows = [
        {
            "request_id": request_id,
            "requested_at": rng.mostly(
                rng.time(step=300) + timedelta(microseconds=rng.choice([0, 0, 1])),
                [None],
                0.03,
            ),
            "user_id": rng.mostly(rng.hot(7, rng.randrange(12)), [None], 0.03),
            "role_name": rng.choice(ROLES),
            "operation": rng.choice(OPERATIONS),
            "record_id": rng.mostly(rng.hot(1, rng.randrange(320)), [None]),
            "reason": rng.choice([None, "why not"]),
        }
        for request_id in range(5000)
    ]
    rows += rng.sample(rows, 300) + [rows[0]] * 1500
    rng.shuffle(rows)
    return rows


def generate_role_assignments(rng: RandomSampler) -> list[dict]:
    return [
        {
            "assignment_id": assignment_id,
            "user_id": rng.hot(7, rng.randrange(2, 60)),
            "role_name": rng.choice(ROLES),
            "valid_from": rng.time(step=3600),
        }
        for assignment_id in rng.sample(range(1000), 300)
    ]


def rules() -> list[dict]:
    rule_specs = [
        ("not_null", "transaction_amount", {}),
        ("not_null", "has_loan", {}),
        ("not_null", "Channel", {}),
        ("not_null", None, {}),
        ("unique", "transaction_id", {}),
        ("unique", "transaction_amount", {}),
        ("in_range", "credit_score", {"low": 0.5, "high": NAN}),
        ("in_range", "account_balance", {"high": 900.0}),
        ("in_range", "transaction_hour", {"low": 9.0, "high": 3.0}),
        ("in_range", "emi_amount", {}),
        ("in_range", "state", {"low": 1.0}),
        ("one_of", "channel", {"allowed": ["online", None, ""]}),
        ("one_of", "kyc_status", {}),
        ("one_of", "kyc_status", {"allowed": []}),
        ("one_of", "has_loan", {"allowed": ["1"]}),
        ("Unique", "transaction_id", {}),
        (None, "channel", {}),
    ]
    return [
        {"rule_id": f"rule {i}", "kind": kind, "column_name": column, **params}
        for i, (kind, column, params) in enumerate(rule_specs)
    ]
