"""Generate a small snapshot of synthetic edge-case rows, many of them deliberately malformed."""

import csv
import io
import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tamiz import schema

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(10,3)": pa.decimal128(10, 3),
}

MISSING_VALUES = [None, "", "N/A", "nan", "NULL", " ", " N/A", "\u3000\t"]
EDGE_CASE_STRINGS = [
    'Tele 15"',
    '"a", b',
    "a\nb",
    "fin\r",
    "a\r\nb",
    "\\",
    "#1",
    "\x1fx\xa0",
    "🎁" * 20,
]

# (typical values, edge cases) for each raw field.
RAW_VALUES = {
    "fecha": (
        [
            "2024-01-15",
            "2025-07-01",
            "2025-09-30",
            "2025-10-01",
            "03/04/2024",
            "25/12/2023",
        ],
        [
            "2024-1-15 0:0",
            "2024-01-15T10:30:00.5",
            "20240115",
            "2024/01-15",
            "2024-02-30",
            "2024-01-15 24:00",
            "2024-01-15 10:30:60",
            "2024-09-08 00:30",
            "1677-09-21",
            "1677-09-22",
            "2262-04-11 23:59:59.999999",
            "2262-04-12",
            "1969-12-31 23:59:59.9995",
            "\xa05-6-2024\n",
            "05/05/2024",
            "0/1/2024",
            "13/13/2024",
            "٢٠٢٤-01-15",
            "15 Jan 2024",
        ],
    ),
    "producto": (
        ["Ratón", "Cable"],
        ["RATON ", "Rato\u0301n", "Cabel", "x" * 100, "x" * 101],
    ),
    "categoria": (["Audio", "Diseño"], ["DISENO", "Disen\u0303o", "Audi", "c" * 51]),
    "cantidad": (
        ["1", "2"],
        ["-2", "2.5", "0.4", "-0", " 5.\t", ".5", "5E-1", "inf", "5d", "3e9"],
    ),
    "precio_unitario": (
        ["10.00", "1.015"],
        [
            "0",
            "-0",
            "-1",
            "1,5",
            "$5",
            "+Infinity",
            "99999999.994",
            "99999999.995",
            "0.004",
            "1e400",
        ],
    ),
    "total": (["10", "20"], ["10.004", "10.006", "-10", "inf", "diez"]),
    "cliente_id": (
        ["CLI-1", "CLI-1", "CLI-2"],
        ["cli-1", "CLI-00000", "007", "C" * 21],
    ),
    "region": (
        ["Norte", "Sur"],
        ["villa d'ORO-baja", "ÑUBLE  alto", "n\u0303uble", "3ra zona"],
    ),
    "vendedor": (["Ana", "Luis"], ["ANA", "Sin asignar", "v" * 101]),
}
STORED_VALUES = {
    "fecha": [
        date(1970, 1, 1),
        date(2023, 1, 31),
        date(2023, 12, 25),
        date(2024, 1, 14),
        date(2024, 1, 15),
        date(2024, 1, 16),
        date(2024, 2, 11),
        date(2024, 2, 12),
        date(2025, 7, 1),
        date(2025, 8, 9),
        date(2025, 10, 1),
        date(2026, 1, 16),
    ],
    "producto": ["Ratón"] * 4
    + ["RATON ", "Rato\u0301n", " Ratón", "Cable", "Cables", "", "nan"],
    "categoria": [
        "Audio",
        "audio  ",
        "Diseño",
        "DISENO",
        "Disen\u0303o",
        "",
        "nan",
        "ALL",
    ],
    "cantidad": [1, 1, 2, 0, -1, 2_000_000_000],
    "precio_unitario": [
        Decimal(price) for price in ("10", "10", "1.02", "30.01", "0", "-5")
    ],
    "total": [
        Decimal(total) for total in ("10", "20", "0", "-10", "0.01", "9999999999.99")
    ],
    "cliente_id": [
        *["CLI-1"] * 5,
        "clí-1 ",
        "CLI-2",
        "CLI-3",
        "CLI-4",
        "CLI-00000",
        "",
        "nan",
        None,
    ],
    "region": ["Norte", "NORTE ", "Sur", "Ñuble", "nuble", "", "Nan"],
    "vendedor": ["Ana", "ana ", "Luis", "SIN ASIGNAR", "", None, *EDGE_CASE_STRINGS],
}
PAYLOAD_VALUES = {
    "fecha": [
        1705276800000,
        1705363199999,
        1759276800000,
        -1,
        1.5,
        "ayer",
        10**14,
        None,
    ],
    "producto": ["raton", "Cable", "Nuevo", "", 7, None],
    "categoria": ["Audio", "nan", ["Audio"], None],
    "cantidad": [1, 2.5, 1e300, 0, "2", True, None],
    "precio_unitario": [None, -1.0, {"valor": 1}],
    "region": ["Sur", *EDGE_CASE_STRINGS],
    "Fecha": ["otra"],
    "nota": [{"a": [1, {"b": None}]}, "}"],
}
NOON = datetime(2024, 1, 31, 12, tzinfo=UTC)


def write_table(
    snapshot_dir: Path, name: str, columns: dict[str, str], rows: list[dict]
) -> None:
    """Write rows to a Parquet table in the snapshot, filling missing columns with null."""
    arrow_schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    table = pa.Table.from_pylist(rows, arrow_schema)
    pq.write_table(table, snapshot_dir / f"{name}.parquet", row_group_size=50)


def generate_raw_sale(rng: Random) -> dict:
    """Generate the nine fields of a raw sale, with occasional edge-case or missing values."""
    sale = {}
    for name, (typical_values, edge_cases) in RAW_VALUES.items():
        pools = [typical_values, edge_cases, MISSING_VALUES, EDGE_CASE_STRINGS]
        sale[name] = rng.choice(rng.choices(pools, [70, 20, 6, 4])[0])
    return sale


def generate_messy_csv(rng: Random) -> str:
    """Generate CSV text with schema drift in the header and occasional malformed records."""
    header = [*schema.FEED_FIELDS, *rng.sample(["total", "nota", "region", "a,b"], 2)]
    rng.shuffle(header)
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])

    def format_record(fields: list) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    sales = [generate_raw_sale(rng) for _ in range(rng.choice([0, 1, 3, 25]))]
    records = [
        format_record([sale.get(name, "nota") for name in header]) for sale in sales
    ]
    tolerated_records = [
        "",
        " \t",
        "corto,2",
        'Tele 15",x"y',
        '"a"b"c,""',
        '"\n\n,"",\n"',
        format_record(header),
    ]
    records += rng.sample(tolerated_records, rng.choice([0, 3]))
    rng.shuffle(records)
    records += rng.choice([[], [], [], [], ["," * 12], ['x,"sin cerrar', "y"]])
    prefix = rng.choice(["", "", "\ufeff", line_ending])
    return prefix + "".join(
        line + line_ending for line in [format_record(header), *records]
    )


def write_messy_snapshot(snapshot_dir: Path, seed: int = 7) -> str:
    """Write all snapshot tables, guaranteeing only unique IDs and the required columns."""
    rng = Random(seed)
    choice = rng.choice

    def sample_ids(count: int) -> list[int]:
        return rng.sample(
            [*range(-5, count), *range(2**41, 2**41 + count * 9000, 9000)], count
        )

    def sample_timestamp() -> datetime:
        return NOON + timedelta(
            minutes=choice([0, 1, 30, 31, 60, 719, 720, -20_000, 900_000])
        )

    def sample_sale_fields() -> dict:
        return {name: choice(values) for name, values in STORED_VALUES.items()}

    def sample_payload() -> str:
        fields = [name for name in PAYLOAD_VALUES if rng.random() < 0.9]
        text = json.dumps({name: choice(PAYLOAD_VALUES[name]) for name in fields})
        malformed = [
            text[:-1],
            text[:25],
            text + " x",
            f"{text},{text}",
            f"[{text}]",
            "",
            "null",
            "7",
        ]
        return choice(
            [text] * 20
            + [f" {text}\n", "{}", "{'fecha': 1}", '{"n":1,"n":2}', *malformed]
        )

    raw_sales = [
        {"row_order": key, "received_at": sample_timestamp(), **generate_raw_sale(rng)}
        for key in sample_ids(900)
    ]
    write_table(snapshot_dir, "ventas_raw", schema.RAW_COLUMNS, raw_sales)

    sales = [
        {"id": key, **sample_sale_fields()}
        | {
            "created_at": choice([NOON, None]),
            "updated_at": choice([sample_timestamp(), None]),
        }
        for key in sample_ids(400)
    ]
    write_table(snapshot_dir, "ventas", schema.SALES_COLUMNS, sales)

    target_ids = (
        [sales[0]["id"]] * 20
        + [sale["id"] for sale in sales[:30]]
        + [*range(9000, 9010)]
    )
    changes = [
        {"change_id": key, "venta_id": choice(target_ids)}
        | {"op": choice("UUUUDDux"), "changed_at": sample_timestamp()}
        | sample_sale_fields()
        | choice([{}] * 5 + [{"region": None}])
        for key in sample_ids(150)
    ]
    write_table(
        snapshot_dir, "ventas_changes", schema.CHANGE_COLUMNS, changes + changes[:30]
    )

    run_ids = [f"run{i}" for i in range(12)] + ["RUN1"] * 6
    payloads = [sample_payload() for _ in range(200)]
    reasons = ["precio_invalido"] * 5 + [
        "fecha_nula, precio_invalido",
        " otro ,, otro",
        ",",
    ]
    rejects = [
        {
            "id": key,
            "execution_id": choice([*run_ids[2:], "unlogged"]),
            "raw_data": choice(payloads),
            "rejection_reason": choice(reasons),
            "rejected_at": choice([sample_timestamp(), None]),
        }
        for key in sample_ids(400)
    ]
    write_table(snapshot_dir, "ventas_rejected", schema.QUARANTINE_COLUMNS, rejects)

    log_entries = [
        {
            "execution_id": choice(run_ids),
            "stage": choice(["EXTRACT", "TRANSFORM", "LOAD", "load"]),
            "status": choice(["STARTED", "COMPLETED", "COMPLETED", "FAILED", "?"]),
            "records_processed": choice([0, 50, None]),
            "records_rejected": choice([0, 3, None]),
            "started_at": choice([sample_timestamp(), sample_timestamp(), None]),
            "completed_at": choice([sample_timestamp(), sample_timestamp(), None]),
            "duration_seconds": choice(
                [Decimal(0), Decimal(rng.randrange(10**9)) / 1000, None]
            ),
        }
        for _ in range(150)
    ]
    log_rows = [{"id": key, **choice(log_entries)} for key in sample_ids(200)]
    write_table(snapshot_dir, "etl_log", schema.LOG_COLUMNS, log_rows)

    csv_texts = [generate_messy_csv(rng) for _ in range(24)] + [
        "\n",
        "fecha;producto\n1;2\n",
    ]
    lines = [
        (i * 3 - 4, line)
        for i, text in enumerate(csv_texts + csv_texts[:8])
        for line in text.split("\n")[:-1]
    ]
    line_rows = [
        {"line_id": key, "file_id": file_id, "line_text": line}
        for key, (file_id, line) in zip(sorted(sample_ids(len(lines))), lines)
    ]
    rng.shuffle(line_rows)
    line_columns = {"line_id": "bigint", "file_id": "bigint", "line_text": "string"}
    write_table(snapshot_dir, "ventas_csv", line_columns, line_rows)

    approved_values = {
        "producto": ["Ratón", "Cable", "cable"],
        "region": ["Sur"],
        "vendedor": ["Ana", "x"],
    }
    catalog = [
        {"campo": field, "valor": value}
        for field in approved_values
        for value in approved_values[field]
    ]
    write_table(
        snapshot_dir, "catalogo", {"campo": "string", "valor": "string"}, catalog
    )

    orders = [
        {"o_orderkey": key, "o_orderdate": choice([sample_timestamp(), None])}
        for key in range(10)
    ]
    write_table(
        snapshot_dir,
        "orders",
        {"o_orderkey": "bigint", "o_orderdate": "timestamp"},
        orders,
    )
    amounts = [1.0, 2.0, 3.0, 0.0, float("nan"), None]
    item_columns = {
        "l_orderkey": "bigint",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_shipdate": "timestamp",
    }
    items = [
        dict(
            zip(
                item_columns,
                [
                    key,
                    choice(amounts),
                    choice(amounts),
                    choice([sample_timestamp(), None]),
                ],
            )
        )
        for key in rng.choices([0] * 6 + [*range(12)], k=150)
    ]
    write_table(snapshot_dir, "lineitem", item_columns, items + items[:20])
    return str(snapshot_dir)
