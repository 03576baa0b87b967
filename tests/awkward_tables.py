"""Small tables covering the edge cases their schemas allow. All data, including corrupt lines, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wickgrid import tuning
from wickgrid.sources.tables import SCHEMAS

# Low thresholds that force small inputs through the large-data code paths: slicing, chunking and no broadcast.
TINY_LIMIT_OVERRIDES = {
    tuning.BROADCAST_BYTES: 1,
    tuning.LOOKUP_SLICE_ROWS: 4,
    tuning.PRODUCT_SLICE_ROWS: 3,
    tuning.WINDOW_CHUNK_ROWS: 7,
    tuning.CHAIN_BLOCK_ROWS: 100,
    tuning.DENSE_COLUMNS: 1,
}

NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
ALL_SCHEMAS = {
    **SCHEMAS,
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
}

_FUTURES_SYMBOLS = ["QVXH0"] * 6 + ["QVXM0"] * 3 + ["KQOH0", "KQOM0"]
_EDGE_CASE_SYMBOLS = [
    "qvxh0",
    "QVXH0 ",
    "QVХH0",
    "KQO/JYV",
    "_hidden",
    ".dot",
    "a+b%2Fc:*",
    "\U0001f600",
    "Ａ",
    "L" * 300,
]
# Midnights, boundaries of the trading session and the default date range, and a time in New York's DST gap.
_HOT_TIMESTAMPS = [
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 3, 10, 10, 0),
    datetime(2019, 12, 24, 10, 0),
    datetime(2019, 12, 24, 18, 0),
    datetime(2019, 12, 24, 23, 0),
    datetime(2019, 12, 25, 0, 0),
    datetime(2020, 1, 1, 0, 0),
    datetime(2020, 1, 1, 10, 5),
]


def write_table(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ALL_SCHEMAS[table_name].split(","))
        ]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / f"{table_name}.parquet"
    )


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.35:
        return datetime(2019, 12, 24, 10) + timedelta(
            milliseconds=rng.randrange(9 * 3_600_000)
        )
    return rng.choice(_HOT_TIMESTAMPS) + timedelta(
        minutes=rng.randint(-7, 7), milliseconds=rng.choice([-1, 0, 0, 1])
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 20
    rng.shuffle(rows)
    return rows


def _trades(rng: random.Random) -> list[tuple]:
    def maybe_replace(value: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.06 else value

    rows = []
    for _ in range(900):
        ts = _random_timestamp(rng)
        symbol = rng.choice(
            _FUTURES_SYMBOLS
            if rng.random() < 0.8
            else [*_EDGE_CASE_SYMBOLS, "", "a,b", None]
        )
        price = maybe_replace(
            round(100 + rng.gauss(0, 0.25), 2),
            None,
            NAN,
            INF,
            0.0,
            -0.04,
            -30.45,
            250.0,
        )
        trade = (
            maybe_replace(rng.randrange(400) + 2**33, 7, -5),
            symbol,
            maybe_replace(ts, None),
            price,
        )
        volume = maybe_replace(rng.randint(1, 300), None, 0, -1, 1700)
        for _ in range(rng.choice([1, 1, 1, 2])):
            delay = timedelta(
                seconds=rng.choice([0, 1, 1, 1, 1, 600, 660, 86_400, -30])
            )
            rows.append(
                (*trade, volume, 1, rng.choice(["B", "S", "b", None]), "F", ts + delay)
            )
    return _add_duplicates(rng, rows)


def _fixes(rng: random.Random, trades: list[tuple]) -> list[tuple]:
    rows = []
    for fix_id, (deal_id, _, ts, *_, received_at) in enumerate(rng.sample(trades, 150)):
        issued_at = (ts or received_at) + timedelta(
            hours=rng.choice([0, 1, 24]), microseconds=rng.choice([-1, 0, 0, 1])
        )
        fix_type = rng.choice(["cancel", "amend", "amend", "Cancel"])
        rows.append(
            (
                fix_id,
                deal_id if fix_id % 9 else 1,
                fix_type,
                rng.choice([99.5, 100.0, None, NAN]),
                issued_at,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_trade_lines(rng: random.Random) -> list[tuple]:
    invalid_values = {
        "MOMENT": [
            "20190229100000000",
            "20191224240000000",
            "20191224100060000",
            "2019122410000000",
            "0" * 17,
            "٢" * 17,
        ],
        "PRICE_DEAL": ["", "1e3", "+1.0", "1.", ".5", '"1.0"', " 1.0", "NaN"],
        "ID_DEAL": ["", "-1", "9" * 19, "1.0"],
    }
    rows = []
    for file_name in [
        "plain.csv",
        "_under.csv",
        ".dot",
        "a b+c%41.csv",
        "not really.gz",
        "sub/dir:[x]*",
        "ф.csv",
        "",
    ]:
        header = rng.sample(
            [rng.choice(["#SYMBOL", "SYMBOL"]), *invalid_values, "REMARK", ""], 6
        )
        lines = [",".join(header)]
        for _ in range(130 if file_name == "plain.csv" else 25):
            symbol = rng.choice([*_FUTURES_SYMBOLS, *_EDGE_CASE_SYMBOLS, ""])
            price = rng.choice(
                ["30.45000", "-0.04000", "007", "0.25", f"{rng.uniform(90, 110):.5f}"]
            )
            fields = {
                "MOMENT": f"{_random_timestamp(rng):%Y%m%d%H%M%S%f}"[:17],
                "PRICE_DEAL": price,
                "ID_DEAL": rng.choice(["9", "010", "9" * 18]),
            }
            if rng.random() < 0.2:
                fields[column] = rng.choice(
                    invalid_values[column := rng.choice(list(invalid_values))]
                )
            line = ",".join(fields.get(column, symbol) for column in header)
            lines.append(
                rng.choice(["", " \t", f"{line},", line[:9], lines[0], lines[-1]])
                if rng.random() < 0.1
                else line
            )
        rows += [
            (file_name, line_number, line)
            for line_number, line in enumerate(lines, start=1)
        ]
    valid_line = "QVXH0,20191224100000000,1.5,1"
    for file_index, header in enumerate(
        [
            "",
            valid_line,
            "symbol,moment,price_deal,id_deal",
            "SYMBOL,#SYMBOL,MOMENT,PRICE_DEAL,ID_DEAL",
            "\ufeffSYMBOL,MOMENT,PRICE_DEAL,ID_DEAL",
        ]
    ):
        rows += [
            (f"bad{file_index}.csv", 1, header),
            (f"bad{file_index}.csv", 2, "SYMBOL,MOMENT,PRICE_DEAL,ID_DEAL"),
            (f"bad{file_index}.csv", 3, valid_line),
        ]
    rows.append(("only header.csv", 1, "SYMBOL,MOMENT,PRICE_DEAL,ID_DEAL"))
    return rng.sample(rows, len(rows))


def _generate_archive_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for symbol, n_candles in [
        ("LONG", 820),
        ("FLAT", 70),
        ("a,b", 60),
        ("", 1),
        *((name, 24) for name in _EDGE_CASE_SYMBOLS),
    ]:
        ts, close = rng.choice(
            [datetime(2019, 3, 10, 1), datetime(2019, 11, 14, 23)]
        ), rng.choice([0.5, 80.0])
        for _ in range(n_candles):
            ts += timedelta(minutes=rng.choice([5] * 12 + [10, 2.5, 1440]))
            noise = [
                0.0 if symbol == "FLAT" else rng.randint(0, 3) / 10 for _ in range(5)
            ]
            open_price = round(close + noise[0] - noise[1], 1)
            close = round(open_price + noise[1] - noise[2], 1)
            high, low = round(max(open_price, close) + noise[3], 1), round(
                min(open_price, close) - noise[4], 1
            )
            high, low = rng.choice(
                [(high, low)] * 30 + [(low, high), (NAN, low), (high, -INF)]
            )
            rows.append(
                (symbol, ts, *(price + 0.0 for price in (open_price, high, low, close)))
            )
    return _add_duplicates(rng, rows)


def _cells(rng: random.Random) -> list[tuple]:
    def random_index(size: int) -> int:
        return 0 if rng.random() < 0.3 else rng.randrange(-2, size + 2)

    def random_value() -> float:
        return (
            rng.choice([0.0, 2.0**-34, None, NAN, INF])
            if rng.random() < 0.08
            else rng.randint(-8, 24) / 8
        )

    rows = [
        (name, random_index(60), random_index(60), random_value())
        for name in ("sparse_a", "sparse_b", "links", "scores")
        for _ in range(220)
    ]
    rows += [
        ("sparse_c", random_index(60), random_index(9) * 2**31, random_value())
        for _ in range(90)
    ]
    rows += [
        (name, i, j, random_value())
        for name in ("dense_a", "dense_b")
        for i in range(-1, 27)
        for j in range(-1, 26)
    ]
    rows += [
        (name, random_index(70), rng.choice([0, 0, 0, 1]), random_value())
        for name in ("weights", "sources", "target")
        for _ in range(70)
    ]
    rows += [
        ("tall", random_index(70), rng.choice([-3, 0, 5, 2**40]), random_value())
        for _ in range(250)
    ]
    rows += [("links", 100 + offset, 101 + offset, 1.0) for offset in range(12)] + [
        ("links", 200, 200, 2.0),
        ("sources", 100, 0, 1.0),
    ]
    rows += [
        ("links", None, 1, 1.0),
        ("sparse_a", 1, None, 1.0),
        ("junk", None, None, None),
        ("zeros", 1, 1, 0.0),
    ]
    return _add_duplicates(rng, rows)


def _generate_updates(rng: random.Random, cells: list[tuple]) -> list[tuple]:
    existing_keys = [
        cell[:3]
        for cell in cells
        if cell[0] in ("sparse_a", "sparse_b") and None not in cell[:3]
    ]
    update_keys = [
        *rng.sample(existing_keys, 25),
        ("sparse_a", 9_000, 3),
        ("sparse_b", 3, 99),
        ("new", 0, 0),
    ]
    values = [None, 0.0, NAN, 0.5, -1.25, 3.0]
    return _add_duplicates(
        rng,
        [
            (
                n,
                *rng.choice(update_keys),
                rng.choice(values),
                rng.choice(_HOT_TIMESTAMPS),
            )
            for n in range(90)
        ],
    )


def _generate_matrix_lines(rng: random.Random) -> list[tuple]:
    def random_line(tag: str, size: int) -> str:
        fields = [
            tag,
            f"{rng.choice(['', '+', '0'])}{rng.randrange(size)}",
            str(rng.choice([0, rng.randrange(size)])),
        ]
        value = rng.choice(
            ["1.5", "-0.25", "2.", ".5", "+1E1", "0", "-3.0517578125e-5", "0.0625"]
        )
        return rng.choice(["\t", " ", " \t "]).join([*fields, value]) + rng.choice(
            ["", "", " ", "\textra"]
        )

    malformed_lines = [
        "",
        "\t",
        " A 1 1 1",
        "A 1 1",
        "A 1.0 1 1",
        "A 1 1 NaN",
        "A 1 1 1e999",
        "A 1 1 1d",
        "a 1 1 1",
        "AB 1 1 1",
        "A -1 0 1",
    ]
    lines_by_dir = {
        "main_a": [random_line(rng.choice("AAAAB"), 13) for _ in range(150)]
        + malformed_lines,
        "main_b": [random_line(rng.choice("BBBBA"), 13) for _ in range(60)]
        + malformed_lines,
        "_left one": [random_line("A", 12) for _ in range(30)],
        "007": [random_line("B", 12) for _ in range(30)] + [" "],
        "both": [random_line(rng.choice("XY"), 12) for _ in range(30)],
        "spilled": ["B 12 0 1"],
        "unsized": ["B 0 0 1"],
    }
    return [
        (dir_name, file_name, line_number, line)
        for dir_name, lines in lines_by_dir.items()
        for file_name, file_lines in [
            ("cells+1", lines[::2]),
            ("_more.gz", lines[1::2]),
        ]
        for line_number, line in enumerate(file_lines, start=1)
    ]


MATRIX_SHAPES = [
    *((name, 60, 60) for name in ("sparse_a", "sparse_b", "links")),
    ("sparse_c", 60, 2**35),
    *((name, 26, 26) for name in ("dense_a", "dense_b", "zeros")),
    *(
        (name, 12, 12)
        for name in ("main_a", "main_b", "_left one", "007", "both", "spilled", "empty")
    ),
    ("narrow", 5, 12),
]
_CANDLE_JOBS = [
    (1, None, None, None, None, None, None, None),
    (2, 420_000, '"QVX.0|KQO/JYV', "20190231", "20191399", "0000", "9999", 3),
    (3, 2**40, "(?i)qvxh0", "00000000", "99999999", "0230", "1801", 0),
    (-4, 1, r"\QQVXM0", None, None, None, None, 1),
    (5, None, '"', None, None, None, None, None),
    (6, None, None, None, None, "2200", "0200", None),
    (7, -1, None, None, None, None, None, None),
    (8, None, "QVXH0)|(x", None, None, None, None, None),
    (9, None, None, None, None, "930", None, None),
]
_PRODUCT_JOBS = [
    (1, "_left one", "007", None, None, None, None),
    (2, "007", "_left one", "ABR", "%.1e", 5, 3),
    (3, "both", "both", "XYZ", "%+8.2f%%", 1, 1),
    (4, "_left one", "empty", None, None, None, None),
    (5, "_left one", "007", "ABA", None, None, None),
    (6, "_left one", "007", "", None, None, None),
    (7, "_left one", "unsized", None, None, None, None),
    (8, "nowhere", "007", None, None, None, None),
    (9, "_left one", "narrow", None, None, None, None),
    (10, "main_a", "main_b", None, None, None, None),
    (11, "both", "spilled", None, None, None, None),
    (12, "_left one", "spilled", None, None, None, None),
    (13, "both", "both", "XYZ", "%d", None, None),
    (14, "nowhere", "007", None, None, 0, None),
    (15, "_left one", "007", None, "%f %f", None, -1),
    (16, "_left one", "007", "AB", "%d", 0, 0),
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    trades, cells = _trades(rng), _cells(rng)
    holdings = [
        (
            rng.choice([1, rng.randrange(9)]),
            rng.choice([*_FUTURES_SYMBOLS, ".dot", "NEVER"]),
            rng.choice([None, -3, 3, 40]),
        )
        for _ in range(60)
    ]
    tables = {
        "trades": trades,
        "trade_fixes": _fixes(rng, trades),
        "trade_lines": _generate_trade_lines(rng),
        "events": [
            (deal_id, ts, symbol, price) for deal_id, symbol, ts, price, *_ in trades
        ],
        "candle_archive": _generate_archive_rows(rng),
        "candle_jobs": _CANDLE_JOBS,
        "holdings": [*holdings, (20, "NEVER", 5), (21, "QVXH0", 5), (21, "QVXH0", -5)],
        "matrix_cells": cells,
        "cell_updates": _generate_updates(rng, cells),
        "matrix_lines": _generate_matrix_lines(rng),
        "matrix_shapes": MATRIX_SHAPES,
        "product_jobs": _PRODUCT_JOBS,
    }
    for table_name, rows in tables.items():
        write_table(data_dir, table_name, rows)
