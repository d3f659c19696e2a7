"""Sample source data for a small retail chain, covering every data quality issue the jobs must handle.

All rows, including the corrupted text, are synthetic.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chubasco.sources.tables import SCHEMAS

HEADER = "id;Sensor_id;valor;fecha"
START = datetime(2024, 2, 12)
DAYS = 28
LARGE_ID = 2**62


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write `rows` to a single Parquet file using the schema of source table `table_name`."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_sources(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all nine source tables; any missing from `tables` are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def document_id(stored: datetime, sequence_number: int) -> str:
    return f"{int((stored - datetime(1970, 1, 1)).total_seconds()):08x}{sequence_number:016x}"


def reading_document(
    reading_id: int,
    sensor_id: int,
    value: float,
    event_time: datetime,
    stored: datetime | None = None,
) -> tuple:
    return document_id(stored or event_time, reading_id), [
        (HEADER, f"{reading_id};{sensor_id};{value};{event_time}")
    ]


STORES = [
    (1, 1, 1, 12, "4.60, -74.10"),
    (2, 1, 2, 30, "4.60, -74.10"),
    (3, 2, 3, 10, " 4.62 ,\t-74.11\n"),
    (4, 2, 1, 9, "4.645,-74.11,2600"),
    (5, 3, 2, None, "-16.5, 179.999"),
    (6, 3, None, 0, "-16.5, -179.99"),
    (7, 99, 3, 15, "89.999, 10"),
    (8, None, 9, -2, "89.999, -170"),
    (9, 1, 1, 11, "0, 0"),
    (10, 2, 2, 20, "200, 5"),
    (11, 2, 2, 20, "3,25, 8,5"),
    (12, 1, 3, 25, None),
    (13, 3, 1, 4, " \t"),
    (14, 3, 1, 14, "NaN, 1"),
    (15, 4, 1, 18, "4.6"),
    (16, 1, 2, 16, "4.6d, 1e999"),
    (17, 2, 2, 10, "+3.001e0, 25."),
    (18, 1, 1, 10, "-0.0, .0"),
    (LARGE_ID, 1, 2, 13, "-90, 180"),
]

SENSORS = [
    (1, "Roof", "4.60, -74.10", 1),
    (2, " roof ", "4.60, -74.10", 1),
    (2, " roof ", "4.60, -74.10", 1),
    (3, None, "4.63, -74.11", 77),
    (3, "Moved", "-16.51, 179.98", None),
    (4, 'Pluviómetro "Este"', "-16.5, -179.999", 3),
    (None, "Unnumbered", "89.9995, 10", 2),
    (5, "Pole", "90, 0", 2),
    (6, "East", "0, 1", 1),
    (7, "West", "0, -1", 1),
    (8, "Never reports", "-20, -175", 1),
    (9, "", "Infinity, 0", 1),
    (10, "Degrees", "4.6°, -74.1°", 1),
    (LARGE_ID, "South", "-89, 400, 3", 1),
    (11, "Nowhere", None, 1),
]

EDGE_CASE_FIELDS = [
    None,
    [],
    [None, (None, "1;1;1;2024-02-20 00:00:00"), (HEADER, None)],
    [
        (HEADER, "9001;1;2.5;2024-02-20 10:00:00"),
        (HEADER, "9001;1;3.5;2024-02-20 10:00:00"),
    ],
    [("fecha;valor;Sensor_id;id;bateria", "2024-02-21 10:00:00;1e0;+02;007;88")],
    [
        (
            "id;Sensor_id;valor;valor;fecha",
            "9002;3;7.77;0.1234567891;2024-02-22 10:00:00",
        )
    ],
    [
        ("id;Sensor_id;valor", "9003;1;1"),
        ("id;sensor_id;valor;fecha", "9004;1;1;2024-02-22 10:00:00"),
    ],
    [("\N{BYTE ORDER MARK}" + HEADER, "9005;1;1;2024-02-22 10:00:00")],
    [("id,Sensor_id,valor,fecha", "9006,1,1,2024-02-22 10:00:00")],
    [
        ("valor", "3"),
        ("nota", None),
        ("nota", ""),
        (" nota ", "x"),
        ("f(x)={a}\t", "y"),
        ("_id", "z"),
        ("", ""),
    ],
    *(
        [(HEADER, record)]
        for record in (
            "",
            "1;2;;",
            "9007;1;1",
            "9008;1;1;2024-02-22 10:00:00;",
            " 9009\t; 1 ;\n.5\r;2024-02-23 00:00:00",
            "5.7;1;1;2024-02-22 10:00:00",
            "9223372036854775808;1;1;2024-02-22 10:00:00",
            "-9223372036854775808;404;1;2024-02-22 10:00:00",
            "9010;S-1;1;2024-02-22 10:00:00",
            "9011;\N{ARABIC-INDIC DIGIT ONE};1;2024-02-22 10:00:00",
            "9012;1;1,5;2024-02-22 10:00:00",
            "9013;1;NaN;2024-02-22 10:00:00",
            "9014;1;1e999;2024-02-22 10:00:00",
            "9015;1;2f;2024-02-22 10:00:00",
            "9016;1;1;2024-02-30 10:00:00",
            "9017;1;1;2024-02-22 24:00:00",
            "9018;1;1;2024-02-22T10:00:00",
            "9019;1;1;2024-02-22 10:00:00\n",
            "9020;1;-9.999;2024-02-24 10:00:00",
            "9021;1;950;2024-02-25 10:00:00",
            "9022;4;1.5;2000-01-01 00:10:00",
            "9023;405;-1;2024-03-09 23:00:00",
            "9024;1;0.4;2024-03-10 02:30:00",
        )
    ),
]


def _generate_documents(rng: random.Random) -> list[tuple]:
    documents = []
    # Each schedule is (sensor id, hours between readings, days with no readings).
    schedules = [
        (1, 3, ()),
        (2, 6, range(9, 12)),
        (3, 6, range(5)),
        (4, 6, range(18, 28)),
        (5, 24, ()),
        (6, 6, (7,)),
    ]
    for sensor_id, interval_hours, outage_days in [
        *schedules,
        (7, 6, (20, 21)),
        (LARGE_ID, 12, ()),
    ]:
        for hour in range(0, DAYS * 24, interval_hours):
            if hour // 24 in outage_days:
                continue
            event_time = START + timedelta(hours=hour)
            value = round(rng.expovariate(0.5), 1) if rng.random() < 0.2 else 0
            stored = event_time + timedelta(
                days=rng.choice([0] * 12 + [1, 4]), seconds=5
            )
            reading_id = len(documents)
            documents.append(
                reading_document(reading_id, sensor_id, value, event_time, stored)
            )
            if rng.random() < 0.04:
                resent_value = value + rng.choice([0, 0.5])
                documents.append(
                    reading_document(
                        reading_id,
                        sensor_id,
                        resent_value,
                        event_time,
                        stored + timedelta(hours=30),
                    )
                )
    stored = START + timedelta(days=12)
    documents += [
        (document_id(stored, 10**6 + index), fields)
        for index, fields in enumerate(EDGE_CASE_FIELDS)
    ]
    return [
        *documents,
        ("not-hexadecimal", [(HEADER, "9025;2;1.25;2024-02-13 01:00:00")]),
    ]


def _generate_sales(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    sales, line_items = [], []
    store_ids = [1] * 6 + [
        2,
        2,
        3,
        3,
        4,
        5,
        5,
        6,
        7,
        8,
        9,
        9,
        10,
        12,
        LARGE_ID,
        555,
        None,
    ]
    for invoice_id in range(900):
        sales.append((3 * invoice_id + 1, rng.choice(store_ids), invoice_id))
        sale_time = START + timedelta(
            days=rng.choice([day for day in range(DAYS) if day != 15])
        )
        sale_time += timedelta(minutes=30 * rng.randrange(48))
        channel_id = rng.choice([1, 1, 1, 2, 2, 2, 3, 4, 9, None])
        product_ids = [
            rng.choice([1, 1, 2, 2, 3, 4, 5, 6, 7, 88, None])
            for _ in range(invoice_id % 5)
        ]
        line_items += [
            (invoice_id, sale_time, product_id, channel_id)
            for product_id in product_ids
        ]
    sales += [
        (LARGE_ID, 1, None),
        (LARGE_ID + 1, 2, 4),
        (LARGE_ID + 2, 2, 4),
        (-5, 5, LARGE_ID),
        (-6, 11, -1),
    ]
    line_items += [
        (None, START, 1, 1),
        (123456, START, 1, 1),
        (4, None, 1, 1),
        (4, datetime(2024, 3, 10, 2, 45), 2, 2),
        (4, datetime(2024, 2, 20, 9, 59, 59, 999999), 2, 2),
        (LARGE_ID, datetime(2000, 1, 1, 0, 20), 3, 1),
        (-1, START + timedelta(days=25), 3, 1),
        (None, None, None, None),
    ]
    return sales, line_items


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of all nine source tables, keyed by table name."""
    rng = random.Random(7)
    sales, line_items = _generate_sales(rng)
    return {
        "ventas": sales,
        "ticket": line_items,
        "tiendas": STORES,
        "ubicacion_sensores": [
            (document_id(START, index), *sensor) for index, sensor in enumerate(SENSORS)
        ],
        "sensor_eventos": _generate_documents(rng),
        "productos": list(
            enumerate(
                ["Arepa", "Arepa", None, "Jugo", "jugo ", "Té", "Pan", "Sopa"], start=1
            )
        ),
        "tipos_compra": [
            (1, "Presencial"),
            (2, "En línea"),
            (3, "En línea"),
            (4, "presencial"),
        ],
        "regiones": [(1, "Valle"), (2, "Valle"), (3, None), (4, "Costa"), (5, "Isla")],
        "tamanos": [(1, "Quiosco"), (2, "Salón"), (3, None)],
    }
