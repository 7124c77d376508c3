"""Generators for small test tables that cover many edge cases.

All data is synthetic, including the account numbers and the corrupted records.
"""

import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql.types import TimestampNTZType

from ledgerfold.schemas import (
    ATTRIBUTES,
    BIGINT,
    SUMMARY_SCHEMA,
    TABLE_SCHEMAS,
    schema_of,
)
from tests.support import write_rows

Row = dict[str, object]

SCHEMAS = {
    **TABLE_SCHEMAS,
    "orders": schema_of(o_orderkey=BIGINT, o_custkey=BIGINT),
    "lineitem": schema_of(
        l_orderkey=BIGINT, l_suppkey=BIGINT, l_shipdate=TimestampNTZType()
    ),
}

# The last two values sort differently by code point than by UTF-16 code unit.
TEXTS = [
    *[None, "", " ", "A", "a", "A ", " A", "A  B", "A\tB", "A|B", "|"],
    *["A,B", 'say "hi"', '"', '""'],
    *[
        "\\",
        "\\N",
        "\\N ",
        'end\\"',
        "NULL",
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "nul\0l",
        "\ufeffA",
    ],
    *["café", "cafe\u0301", "CAFÉ", "straße", "{x}", "%", "x" * 1800],
    *["Ａ", "\U0001f6d2"],
]
AMOUNTS = [
    None,
    *map(Decimal, ["0.00", "-0.50", "12.34", "1000.00", "9999999999999999.99"]),
]
POSTED_DATES = [
    None,
    *map(
        date.fromisoformat,
        """0001-01-09 1582-10-10 1899-12-31 1900-01-01 1969-12-31 1970-01-01 2025-12-25 2025-12-31
        2026-01-01 2026-01-07 2026-01-08 2026-02-28 2026-05-20 2026-05-21 2026-09-24 2026-09-30
        2026-10-01 2026-11-30 2026-12-01 2026-12-30 2026-12-31 2027-01-01 2027-01-06 2027-01-07
        2099-12-31 2100-01-01 9999-12-01""".split(),
    ),
]
LOAD_DATES = [date(2026, 9, 28) + timedelta(days=n) for n in (-271, 0, 2, 3, 4, 95)]
BATCH_DATES = [date(2026, 11, 16) + timedelta(weeks=n) for n in range(5)]

INVALID_FIELD_VALUES = {
    "counter_party_cnt": [
        "",
        "-1",
        "+1",
        " 1",
        "1.0",
        "1" * 19,
        "١",
        '"\\N"',
        '"1\n"',
        '"7"',
    ],
    "total_usd_amount": [
        "1.",
        ".5",
        "1.234",
        "1e3",
        "--1",
        "9" * 27,
        "9" * 26,
        "-0.5",
        "NaN",
    ],
    "last_tnx_date": [
        "2026-02-29",
        "2026-1-1",
        "0000-01-01",
        "0001-01-01",
        "2026-01-01 ",
        "2026",
    ],
    "merchant_nm": [
        'a"b',
        '"a"b',
        '"a',
        "a,b",
        "a\nb",
        ' "a"',
        '"\\N"',
        '""',
        '"a""',
        '"a,""b"',
    ],
}


def party_id(row: Mapping[str, object], separator: str = "|") -> str:
    return separator.join(row[name] for name in ATTRIBUTES if row[name] is not None)


def encode_field(value: object) -> str:
    if value is None:
        return "\\N"
    text = str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text


def make_tables(seed: int = 7) -> dict[str, list[Row]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    merchants = _make_merchant_tuples(rng)
    keyed_transactions = _transactions(rng, merchants, 400)
    for row in keyed_transactions:
        row["party_id"] = rng.choice(
            [party_id(row)] * 3 + [None, "", party_id(merchants[0])]
        )
    return {
        "card_trans": _transactions(rng, merchants, 1500),
        "card_trans_keyed": keyed_transactions,
        "card_merchants": _make_target(rng, merchants),
        "merchant_loads": _make_loads(rng, merchants),
        "merchant_lines": _make_lines(rng, merchants),
        "job_specs": _make_job_specs(rng),
        "job_audit": _make_job_audit(rng),
        "documents": [
            {
                "doc_id": n,
                "text": text,
                "lang": rng.choice(TEXTS),
                "source": rng.choice(TEXTS),
                "n_chars": rng.choice([None, 0, -5, 2**63 - 1]),
            }
            for n, text in enumerate(TEXTS * 3)
        ],
        "orders": [
            {"o_orderkey": n, "o_custkey": rng.choice([None, *range(12)])}
            for n in range(30)
        ],
        "lineitem": [
            {
                "l_orderkey": rng.randrange(35),
                "l_suppkey": rng.choice([None, 1, 2, 3]),
                "l_shipdate": rng.choice(
                    [
                        None,
                        datetime(1969, 12, 31, 23),
                        datetime(1970, 1, 1),
                        datetime(2100, 1, 1),
                    ]
                    + [datetime(2001, 6, 30, 23, 59)] * 4
                    + [datetime(2001, 7, 1)]
                ),
            }
            for _ in range(90)
        ],
    }


def write_tables(data_dir: Path, tables: Mapping[str, list[Row]]) -> None:
    """Write every table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)


def _make_merchant_tuples(rng: random.Random) -> list[Row]:
    """Generate merchant attribute tuples, including key collision pairs and an all-null tuple."""
    categories = [None, "0000", "0000 ", "", " ", *["5411", "5411 "] * 4]
    colliding_rows = []
    for name in TEXTS * 2:
        row = {column: rng.choice(["A", "A", "B", None, ""]) for column in ATTRIBUTES}
        row.update(
            merchant_nm=name,
            merchant_city_nm=rng.choice(TEXTS[:20]),
            merchant_nbr=rng.choice(
                [None, "0" * 15, "0" * 14, "", *map(str, range(40))]
            ),
            merchant_sic_cde=rng.choice(categories),
        )
        colliding_rows.append({**row, "merchant_ica_nbr": "7", "mvv_id": None})
        colliding_rows.append({**row, "merchant_ica_nbr": None, "mvv_id": "7"})
    base_row = {**dict.fromkeys(ATTRIBUTES, "P"), "merchant_sic_cde": "5411"}
    name_variants = [{**base_row, "merchant_nm": name} for name in TEXTS]
    padded_row = {**base_row, "merchant_sic_cde": "5411 "}
    return [
        base_row,
        padded_row,
        *name_variants,
        *colliding_rows,
        dict.fromkeys(ATTRIBUTES),
    ]


def _transactions(rng: random.Random, merchants: list[Row], count: int) -> list[Row]:
    """Generate skewed transactions: a third belong to one merchant and a fifth are redelivered."""
    ids = [-(2**63), 2**63 - 1, 2**53 + 1, *(rng.getrandbits(63) for _ in range(count))]
    rows = [
        {
            "trans_id": trans_id,
            **(merchants[0] if rng.random() < 1 / 3 else rng.choice(merchants)),
            "business_card_account_nbr": rng.choice(
                [None, "", "BA1", "BA1 ", "ba1", "BA2"]
            ),
            "usd_amt": rng.choice(AMOUNTS),
            "transaction_posted_dt": rng.choice(POSTED_DATES),
            "record_load_date": rng.choice(LOAD_DATES),
        }
        for trans_id in ids
    ]
    changes = [
        {},
        {"record_load_date": LOAD_DATES[-1]},
        {"usd_amt": None},
        {"mvv_id": ""},
    ]
    rows += [{**row, **rng.choice(changes)} for row in rng.choices(rows, k=count // 5)]
    rng.shuffle(rows)
    return rows


def _make_summary(rng: random.Random, merchant: Row) -> Row:
    return {
        **merchant,
        "party_id": party_id(merchant),
        "counter_party_cnt": rng.choice([None, 1, 1]),
        "total_usd_amount": rng.choice(AMOUNTS[:2]),
        "total_tnx_count": 2,
        "first_occur_date": rng.choice([None, date(2026, 1, 1)]),
        "last_tnx_date": date(2026, 1, 1),
        "record_load_date": rng.choice(BATCH_DATES),
    }


def _make_target(rng: random.Random, merchants: list[Row]) -> list[Row]:
    rows_by_key = {}
    for merchant in rng.choices(merchants, k=130):
        key = rng.choice(
            [party_id(merchant)] * 3
            + [party_id(merchant, ""), f"id {len(rows_by_key)}"]
        )
        rows_by_key[key] = {
            **_make_summary(rng, merchant),
            "party_id": key,
            "record_load_date": rng.choice(LOAD_DATES[:4]),
            "card_network": rng.choice([None, "", "NET"]),
            "party_name_array": rng.choice([None, [], ["a", None]]),
            "phone_number": rng.choice([None, "", "", "0" * 15, *map(str, range(70))]),
            "duns_number": rng.choice([None] * 25 + ["", "1", "D1", "D2"]),
            "duns_match_validation_date": rng.choice([None, date(2026, 1, 1)]),
        }
    return list(rows_by_key.values())


def _make_loads(rng: random.Random, merchants: list[Row]) -> list[Row]:
    """Generate five load batches, three of which each contain a different data quality error."""
    rows = [
        {
            **_make_summary(rng, rng.choice([merchants[0], rng.choice(merchants)])),
            "load_seq": n,
        }
        for n in rng.sample(range(-500, 500), 300)
    ]
    rows[0].update(record_load_date=BATCH_DATES[0], party_id=None)
    rows[1].update(record_load_date=BATCH_DATES[2], counter_party_cnt=3)
    rows[2].update(record_load_date=BATCH_DATES[4], first_occur_date=date(2026, 1, 2))
    return rows


def _make_lines(rng: random.Random, merchants: list[Row]) -> list[Row]:
    def make_line(merchant: Row, **raw_overrides: str) -> str:
        summary = _make_summary(rng, merchant)
        return ",".join(
            raw_overrides.get(name, encode_field(summary[name]))
            for name in SUMMARY_SCHEMA.names
        )

    valid_line = make_line(merchants[0])
    lines = [make_line(merchant) for merchant in merchants]
    lines += [
        "",
        valid_line + ",",
        valid_line + "\n",
        valid_line[:-11],
        make_line(merchants[1], party_id="\\N"),
    ]
    lines += [
        make_line(rng.choice(merchants), **{name: text})
        for name, texts in INVALID_FIELD_VALUES.items()
        for text in texts
    ]
    rng.shuffle(lines)
    return [{"line_id": n, "line": text} for n, text in enumerate(lines)]


def _make_job_specs(rng: random.Random) -> list[Row]:
    dates = [
        None,
        date(2026, 1, 1),
        date(2026, 1, 8),
        date(2026, 10, 1),
        date(2027, 1, 1),
    ]
    bounds = [
        *[("0", "-5"), (" 1 ", "9" * 30), ("1", "2026-01-01"), ("", "1")],
        *[(None, "1"), ("1\n", "2")],
        *[
            ("2026-01-01", " 2026-10-01"),
            ("2026-10-01", "2026-01-01"),
            ("2026-1-1", "2026-10-01"),
        ],
        *[
            ("2026-02-30", "2026-10-01"),
            ("2026-10-01", "2026-10-01"),
            ("0000-01-01", "2026-10-01"),
        ],
    ]
    partition_columns = ["transaction_posted_dt", " record_load_date", "trans_id"]
    partition_specs = [
        (column, pair) for column in partition_columns for pair in bounds
    ] + [("USD_AMT", bounds[0])]
    key_columns = [
        "merchant_nm",
        "business_card_account_nbr",
        "MERCHANT_NM",
        "usd_amt",
        "a`b",
        "",
        None,
    ]
    return [
        {
            "job_name": f"job {n}",
            "key_column": key_columns[n % len(key_columns)],
            "start_date": rng.choice(dates[:4]),
            "end_date": rng.choice(dates),
            "batch_enabled": rng.choice([None, False, True, True, True]),
            "window_days": rng.choice([None, -1, 0, 7, 7, 365, 365]),
            "max_batches": rng.choice([None, -1, 0, 1, 3, 3, 400, 400]),
            "partition_column": column,
            "partition_lower": lower,
            "partition_upper": upper,
            "partition_num": rng.choice([None, 1, *[2, 64] * 6]),
            "target_table": rng.choice(["shared", "../escape", ""]),
        }
        for n, (column, (lower, upper)) in enumerate(partition_specs)
    ]


def _make_job_audit(rng: random.Random) -> list[Row]:
    return [
        {
            "audit_id": n * 3,
            "job_name": f"job {rng.randrange(45)}",
            "initial_ts": datetime(2026, 9, 29, 23)
            + timedelta(hours=13 * rng.randrange(6)),
            "run_status": rng.choice(["SUCCESS", "FAILED", "success"]),
        }
        for n in range(150)
    ]
