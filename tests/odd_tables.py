"""Synthetic edge-case input tables with skewed keys, extreme values, duplicates and corrupt data.

The hot keys are just large enough to be salted and sliced.
"""

import json
import math
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from ledgerscope import schemas
from ledgerscope.sources.tables import TABLE_SCHEMAS
from tests.builders import (
    HEADER,
    make_arrow_table,
    make_feed_record,
    make_transfer,
    make_txn,
)

HOT_KEY_SENDER = "C90000000001"
MAX_AMOUNT = Decimal("9999999999999999.99")
# The last two sort differently in UTF-8 and UTF-16.
EDGE_CASE_NAMES = [
    "",
    " ",
    " C1",
    "c1",
    "O'Brien",
    'a"b,c\\',
    "NA",
    "支店" * 25,
    "～",
    "😀" * 50,
]
NAMES = [f"C{number}" for number in range(150)] + EDGE_CASE_NAMES
TYPES = [*schemas.TRANSACTION_TYPES, "TRANSFER", "CASH_OUT"] * 9 + [
    "transfer",
    "",
    "DEBIT ",
]
EDGE_CASE_STEPS = [-(2**31), -25, -24, -23, -1, 0, 23, 24, 359, 360, 2**31 - 1]
EDGE_CASE_AMOUNTS = [
    "-5",
    "0",
    "0.01",
    "50000",
    "50000.01",
    "100000",
    "200000",
    "200000.01",
]
EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    -0.0,
    -1.0,
    0.004,
    1.005,
    2.675,
    200000.004,
    9999999999999998.0,
]
BASE_TIMESTAMP = datetime(2025, 3, 25)


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Generate and write all six input tables and return the directory path."""
    rng = Random(seed)
    ledger_rows = _ledger(rng)
    tables = {
        "txn_ledger": ledger_rows,
        "txn_feed": _generate_feed(rng, ledger_rows),
        "feed_lines": _generate_feed_lines(rng),
        "txn_changes": _generate_changes(rng, ledger_rows),
        "audit_log": _generate_audit_log(rng, ledger_rows),
        "score_requests": [
            {
                "account_id": rng.choice(
                    [HOT_KEY_SENDER, None, rng.choice([*NAMES, "M1", "x" * 400])]
                )
            }
            for _ in range(3000)
        ],
    }
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    return write_tables(folder, shuffled)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each input table as Parquet, empty if not provided, and return the directory path."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _maybe_inject_edge_case(
    rng: Random, default, edge_cases: list, probability: float = 0.1
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_amount(rng: Random) -> Decimal:
    amount = Decimal(rng.randrange(10 ** rng.randint(3, 8))) / 100
    return _maybe_inject_edge_case(
        rng,
        Decimal(_maybe_inject_edge_case(rng, amount, EDGE_CASE_AMOUNTS)),
        [MAX_AMOUNT, -MAX_AMOUNT],
        0.003,
    )


def _generate_timestamp(rng: Random) -> datetime | None:
    timestamp = BASE_TIMESTAMP + timedelta(microseconds=rng.randint(-(10**12), 10**12))
    return _maybe_inject_edge_case(rng, timestamp, [None, BASE_TIMESTAMP])


def _ledger(rng: Random) -> list[dict]:
    rows = [
        make_txn(
            step=_maybe_inject_edge_case(
                rng, rng.randint(1, 743), EDGE_CASE_STEPS, 0.05
            ),
            type=rng.choice(TYPES),
            amount=_generate_amount(rng),
            name_orig=rng.choice(
                [
                    HOT_KEY_SENDER,
                    _maybe_inject_edge_case(rng, rng.choice(NAMES), [f"N{n}"]),
                ]
            ),
            name_dest=_maybe_inject_edge_case(
                rng, rng.choice(NAMES), [HOT_KEY_SENDER, f"M{n}", f"A{n}"], 0.6
            ),
            is_fraud=rng.random() < 0.08,
            is_flagged_fraud=rng.random() < 0.05,
            loaded_at=_generate_timestamp(rng),
            **{
                c: _maybe_inject_edge_case(
                    rng, _generate_amount(rng), [None, 0, 0], 0.2
                )
                for c in schemas.BALANCE_COLUMNS
            },
        )
        for n in range(3600)
    ]
    rows += [make_transfer(HOT_KEY_SENDER, "C7", step=300, amount=150_000)] * 1000
    rows += rng.sample(rows, 50)
    for sender_index in range(70):
        size = [5, 8, 14, 18, 22, 52, 60][sender_index % 7]
        recipients = [
            f"T{size}-{index}" for index in range(size + 2) if rng.random() < 0.87
        ]
        rows += [
            make_txn(name_orig=f"W{sender_index}", name_dest=recipient)
            for recipient in recipients
        ]
    ids = rng.sample(range(-1000, 2**40), len(rows))
    return [{**row, "id": row_id} for row, row_id in zip(rows, ids, strict=True)]


def _generate_record(rng: Random, storable: bool) -> dict:
    doubles = (
        EDGE_CASE_DOUBLES[:-1]
        if storable
        else [*EDGE_CASE_DOUBLES, math.inf, -math.inf, 1e16, -6e15]
    )
    names = [None, *EDGE_CASE_NAMES] if storable else [None, "x" * 51]
    return make_feed_record(
        step=_maybe_inject_edge_case(
            rng,
            rng.randint(-10, 90),
            [0] if storable else [None, *EDGE_CASE_STEPS],
            0.02,
        ),
        type=_maybe_inject_edge_case(rng, rng.choice(TYPES), [None, "T" * 21], 0.03),
        amount=_maybe_inject_edge_case(
            rng, rng.choice([7.0, 60_000.0, 250_000.5, rng.random() * 1e5]), doubles
        ),
        nameorig=_maybe_inject_edge_case(
            rng, rng.choice([HOT_KEY_SENDER, rng.choice(NAMES[:20])]), names
        ),
        namedest=_maybe_inject_edge_case(
            rng, rng.choice([HOT_KEY_SENDER, *NAMES[:20]]), names
        ),
        isfraud=_maybe_inject_edge_case(rng, 0, [1, 1, 2, -1, None]),
        isflaggedfraud=_maybe_inject_edge_case(rng, 0, [1, None]),
        **{
            name: _maybe_inject_edge_case(
                rng, rng.choice([0.0, round(rng.random() * 1e6, 3)]), doubles
            )
            for name in (
                "oldbalanceorg",
                "newbalanceorig",
                "oldbalancedest",
                "newbalancedest",
            )
        },
    )


def _generate_feed(rng: Random, ledger_rows: list[dict]) -> list[dict]:
    batch_ids = [rng.choice([-3, 0, 5, 5, 5, 5, 8, 13, 2**40]) for _ in range(3000)]
    rows = [
        {**_generate_record(rng, storable=batch_id < 13), "batch_id": batch_id}
        for batch_id in batch_ids
    ]
    rows += [make_feed_record(batch_id=2, type="REFUND")] * 3
    rows += [
        make_feed_record(
            batch_id=8, type="CASH_OUT", nameorig=HOT_KEY_SENDER, amount=250_000.5
        )
    ] * 1000
    rows += rng.sample(rows, 100)
    converters = {schemas.DOUBLE: float, schemas.INT: int, schemas.STRING: str}
    for ledger_row in rng.sample(ledger_rows, 100):
        non_null_fields = [
            field
            for field in schemas.RAW_FIELDS
            if ledger_row.get(field.ledger_name) is not None
        ]
        values = {
            f.name: converters[f.data_type](ledger_row[f.ledger_name])
            for f in non_null_fields
        }
        rows.append({**values, "batch_id": 21})
    ids = rng.sample(range(-1000, 2**40), len(rows))
    return [{**row, "record_id": row_id} for row, row_id in zip(rows, ids, strict=True)]


def _generate_feed_lines(rng: Random) -> list[dict]:
    def format_csv_field(value) -> str:
        text = (
            rng.choice(["", "NA", "null", "#N/A N/A"]) if value is None else str(value)
        )
        needs_quotes = '"' in text or "," in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def generate_csv_lines(num_rows: int, storable: bool = True) -> list[str]:
        columns = rng.sample([*HEADER.split(","), "memo"], 12)
        rows = [
            {**_generate_record(rng, storable), "memo": 'a, "b" \\'}
            for _ in range(num_rows)
        ]
        return [",".join(columns)] + [
            ",".join(format_csv_field(row[c.lower()]) for c in columns) for row in rows
        ]

    valid_line = "1,DEBIT,5,C1,1.25E7,.5,B1, 7 ,5.,+1, 0"
    malformed_lines = [
        valid_line + ",surplus",
        valid_line + ",",
        valid_line.replace("C1", '"C1'),
        valid_line.replace("C1", '"C"1'),
        valid_line.replace("C1", 'C"1'),
        *[
            valid_line.replace("1.25E7", invalid)
            for invalid in ("1d", "0x10", "Infinity", "1e", " NA", "١", "-")
        ],
        *[
            valid_line.replace("1,", f"{invalid},", 1)
            for invalid in ("1.0", "2147483648", "\t1")
        ],
        "   ",
        HEADER,
    ]
    files = [
        generate_csv_lines(1500),
        generate_csv_lines(200),
        generate_csv_lines(200, storable=False),
        [HEADER],
        [HEADER, valid_line, "", valid_line, "2,DEBIT,5,C1,1,1,B1", ",,,"],
        [
            f"{HEADER},memo",
            valid_line + ',"' + '""x,' * 20_000 + '"',
            valid_line.replace("5,", "-inf,", 1),
        ],
        [HEADER, valid_line.replace("5,", "inf,", 1)],
        [HEADER.replace("nameOrig", "nameorig"), valid_line],
        ["", HEADER, valid_line],
        *[[HEADER, valid_line, line] for line in malformed_lines],
    ]
    return [
        {
            "file_id": 7 * file_index - 10,
            "line_no": 3 * line_index - 1,
            "line_text": line,
        }
        for file_index, lines in enumerate(files)
        for line_index, line in enumerate(lines)
    ]


def _generate_changes(rng: Random, ledger_rows: list[dict]) -> list[dict]:
    hot_id, *other_ids = [row["id"] for row in rng.sample(ledger_rows, 500)]
    rows = []
    for index in range(2400):
        txn_id = rng.choice(
            [hot_id, _maybe_inject_edge_case(rng, rng.choice(other_ids), [None, -5000])]
        )
        operations = ["update", None, "VOID"] + ["DELETE"] * 6 * (
            txn_id != hot_id or index > 2200
        )
        rows.append(
            {
                "change_id": index * 1001 - 50,
                "txn_id": txn_id,
                "operation": _maybe_inject_edge_case(rng, "UPDATE", operations, 0.2),
                "new_type": _maybe_inject_edge_case(
                    rng, None, [*TYPES, "T" * 30], 0.01 if txn_id == hot_id else 0.3
                ),
                "new_amount": _maybe_inject_edge_case(
                    rng, None, [_generate_amount(rng)], 0.3
                ),
                "new_is_fraud": _maybe_inject_edge_case(rng, None, [True, False]),
                "new_is_flagged_fraud": _maybe_inject_edge_case(
                    rng, None, [True, False]
                ),
                "requested_at": _generate_timestamp(rng),
                "requested_by": rng.choice([None, "analyst"]),
            }
        )
    return rows + rng.sample(rows, 200)


def _generate_audit_log(rng: Random, ledger_rows: list[dict]) -> list[dict]:
    def to_json_value(value) -> str:
        if isinstance(value, datetime):
            value = value.isoformat()
        return str(value) if isinstance(value, Decimal) else json.dumps(value)

    def generate_row_image(row: dict) -> str | None:
        fields = {name: to_json_value(row.get(name)) for name in schemas.LEDGER_COLUMNS}
        name = rng.choice(list(fields))
        fields[name] = _maybe_inject_edge_case(
            rng, fields[name], ['"12"', "1", "true", "[]", "1.5", "2e2"], 0.3
        )
        fields.pop(_maybe_inject_edge_case(rng, None, list(fields)), None)
        pairs = [
            f'"{key}": {value}'
            for key, value in {**fields, "note": '{"id": 1}'}.items()
        ]
        text = "{" + ", ".join(rng.sample(pairs, len(pairs))) + "}"
        return _maybe_inject_edge_case(
            rng, text, [None, "", "{}", "7", f"[{text}]", text[:-5]], 0.05
        )

    hot_row, *other_rows = rng.sample(ledger_rows, 400)
    other_rows += [
        {**row, "id": -2000 - index}
        for index, row in enumerate(rng.sample(ledger_rows, 300))
    ]
    rows = []
    for index in range(2600):
        operation = _maybe_inject_edge_case(
            rng, rng.choice(["UPDATE", "DELETE"]), [None, "delete"], 0.03
        )
        image_column = "old_data" if operation == "DELETE" else "new_data"
        rows.append(
            {
                "audit_id": index * 977 - 300,
                "table_name": _maybe_inject_edge_case(
                    rng, "transactions", [None, "Transactions"], 0.03
                ),
                "operation": operation,
                image_column: generate_row_image(
                    rng.choice([hot_row, rng.choice(other_rows)])
                ),
                "changed_at": _generate_timestamp(rng),
                "changed_by": rng.choice([None, "", "analyst", "Analyst"]),
            }
        )
    return rows
