"""Builders for test input tables. All pairs, desks, prices and malformed records are synthetic."""

import json
import random
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

NAN, INFINITY = float("nan"), float("inf")

_TEXT = pa.string()
_NUMBER = pa.float64()
_WHOLE = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")
_BAR_TYPE = pa.struct(
    {
        name: _WHOLE if name in ("t", "n") else _NUMBER
        for name in "t o c h l n v vw".split()
    }
)
_FILE_COLUMNS = {"file_path": _TEXT, "modified_at": _INSTANT, "body": _TEXT}
_TABLE_COLUMNS = {
    "instruments": {"currency_pair": _TEXT, "base_size": _TEXT},
    "desk_limits": {"desk": _TEXT, "valid_from": pa.date32(), "var_limit_usd": _NUMBER},
    "rate_documents": {
        "source_file": _TEXT,
        "ticker": _TEXT,
        "results": pa.list_(_BAR_TYPE),
        "ingestion_time": _INSTANT,
    },
    "position_lines": {
        "date": _TEXT,
        "currency_pair": _TEXT,
        "position_size": _NUMBER,
        "direction": _TEXT,
        "desk": _TEXT,
        "generated_at": _TEXT,
        "source_file": _TEXT,
        "ingestion_time": _INSTANT,
    },
    "rate_files": _FILE_COLUMNS,
    "position_files": _FILE_COLUMNS,
}


def day(number: int) -> date:
    """Return the date for a day offset. Day 0 is 2025-01-01, a Wednesday."""
    return date(2025, 1, 1) + timedelta(days=number)


def make_timestamp(number: int, hours: float = 0, micros: int = 0) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(
        days=number, hours=hours, microseconds=micros
    )


def make_bar(number: int, close: float | None, **overrides) -> dict:
    prices = dict.fromkeys(("o", "c", "h", "l", "vw"), close)
    return {
        "t": int(make_timestamp(number).timestamp()) * 1000,
        **prices,
        "n": 1,
        "v": 1.0,
        **overrides,
    }


def make_rate_document(
    pair: str, bars: Sequence[dict | None] | None, ingested_at: datetime, **overrides
) -> dict:
    return {
        "source_file": f"{pair}.json",
        "ticker": f"C:{pair}",
        "results": bars,
        "ingestion_time": ingested_at,
        **overrides,
    }


def make_position_line(
    number: int,
    pair: str | None,
    size: float | None = 1000.0,
    direction: str | None = "LONG",
    **overrides,
) -> dict:
    position = {
        "date": str(day(number)),
        "currency_pair": pair,
        "position_size": size,
        "direction": direction,
    }
    return {
        **position,
        "desk": "Spot",
        "source_file": "positions.json",
        "ingestion_time": make_timestamp(number, 6),
        **overrides,
    }


def landed(path: str, body: str, modified_at: datetime = make_timestamp(0)) -> dict:
    return {"file_path": f"landing/{path}", "modified_at": modified_at, "body": body}


def add_rows(folder: Path, **tables: Iterable[dict]) -> str:
    """Append a Parquet file to each given table in a data directory. Other missing tables are created empty."""
    for name, columns in _TABLE_COLUMNS.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            rows = pa.Table.from_pylist(list(tables.get(name, ())), pa.schema(columns))
            pq.write_table(rows, table_dir / f"{uuid4().hex}.parquet")
    return str(folder)


def make_closes_df(
    spark: SparkSession, **closes_by_pair: dict[int, str | None]
) -> DataFrame:
    rows = [
        (day(day_offset), pair, None if close is None else Decimal(close))
        for pair, closes in closes_by_pair.items()
        for day_offset, close in closes.items()
    ]
    return make_df(spark, rows, "date date, currency_pair string, close decimal(18,6)")


def make_returns_df(
    spark: SparkSession, returns_by_pair: dict[str, dict[int, float | None]]
) -> DataFrame:
    rows = [
        (day(day_offset), pair, Decimal(1), None if value is None else float(value))
        for pair, returns in returns_by_pair.items()
        for day_offset, value in returns.items()
    ]
    return make_df(
        spark,
        rows,
        "date date, currency_pair string, close_rate decimal(18,6), daily_return double",
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that later actions don't have to start Python workers."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


LAST_DAY = 60
CHAINED_PAIRS = ["AAAEUR", "AAABBB", "CCCBBB", "CCCDDD", "EEEDDD", "AAAJPY"]
EDGE_CASE_PAIRS = [
    "USDEUR",
    "USDUSD",
    "XXXYYY",
    "eurusd",
    "EUR/USD",
    "USD",
    "",
    "ÉURUSD",
    "EURUSD\n",
]
PAIRS = [
    "EURUSD",
    "USDJPY",
    "EURJPY",
    "GBPUSD",
    "PEGUSD",
    "GAPUSD",
    "NEWUSD",
    "NILUSD",
    *CHAINED_PAIRS,
    *EDGE_CASE_PAIRS,
]
DESKS = ["Spot", "spot", "Spot ", "*", "", "～", "\U0001f4b1", None]


def generate_edge_case_tables(seed: int, wild: bool) -> dict[str, list[dict]]:
    """Generate small tables with many edge cases. With `wild`, implausible closes remain after deduplication."""
    rng = random.Random(seed)
    documents = list(_generate_rate_documents(rng, wild))
    lines = list(_generate_position_lines(rng))
    documents += rng.sample(documents, 50)
    lines += rng.sample(lines, 50)
    rng.shuffle(documents)
    rng.shuffle(lines)
    sizes = ["1_000", "1000.5", "+9_1_0.5", "1000", "1_000", "1000"]
    sizes += ["0", "-5", "", None, "1e3", " 7", "7\n", "1.", "_1", "٧"]
    size_by_pair = dict(zip(PAIRS, sizes, strict=False)) | {
        "NOQUOT": "1000",
        "FUTURE": "1000",
    }
    return {
        "instruments": [
            {"currency_pair": pair, "base_size": size}
            for pair, size in size_by_pair.items()
        ],
        "rate_documents": documents,
        "position_lines": lines,
        "rate_files": list(_generate_rate_files(rng)),
        "position_files": list(_generate_position_files(rng, lines)),
        "desk_limits": list(_generate_limits(rng)),
    }


def _generate_limits(rng: random.Random) -> Iterator[dict]:
    for desk in DESKS[1:] * 12:
        amount = rng.choice(
            [
                None,
                NAN,
                INFINITY,
                -5.0,
                0.0,
                *(rng.uniform(100, 400) for _ in range(10)),
            ]
        )
        yield {
            "desk": desk,
            "valid_from": rng.choice([None, *map(day, range(5, 80, 7))]),
            "var_limit_usd": amount,
        }


def _generate_quoted_days(rng: random.Random, pair: str) -> list[int]:
    days_by_pair = {
        "EURUSD": range(-300, LAST_DAY),
        "GAPUSD": [-200, -120, -50, -15, 20, 56, 57],
        "NEWUSD": [],
    }
    default_days = (
        day_offset
        for day_offset in range(-45, LAST_DAY)
        if day(day_offset).weekday() != 5 and rng.random() < 0.85
    )
    return [*days_by_pair.get(pair, default_days), LAST_DAY]


def _generate_rate_documents(rng: random.Random, wild: bool) -> Iterator[dict]:
    market_factor = {
        day_offset: rng.uniform(-0.02, 0.02) for day_offset in range(-300, LAST_DAY + 1)
    }
    invalid_values = [None, NAN, INFINITY, 1e13]
    outliers = [0.0, -1.0, 2.5, 1.15, 0.85, 1.0]
    for pair_index, pair in enumerate(PAIRS):
        for day_offset in _generate_quoted_days(rng, pair):
            hours = sorted(
                rng.choices(
                    [-30, 6, 6, 23.999, 24, 54, 54.001, 1200],
                    k=rng.choice([1, 2, 2, 4]),
                )
            )
            for version, hour in enumerate(hours):
                close = round(
                    1
                    + market_factor[day_offset] * (pair_index % 3 - 1)
                    + rng.uniform(-0.015, 0.015),
                    7,
                )
                close = {"PEGUSD": 1.0, "NILUSD": None}.get(pair, close)
                if rng.random() < 0.1 and day_offset < LAST_DAY:
                    close = rng.choice(
                        invalid_values + outliers
                        if wild or hour < hours[-1]
                        else invalid_values
                    )
                corrupt_fields = (
                    field for field in ("o", "h", "l", "vw", "v") if rng.random() < 0.1
                )
                overrides = {
                    field: rng.choice(invalid_values + outliers)
                    for field in corrupt_fields
                }
                bars = [make_bar(day_offset, close, **overrides)]
                if rng.random() < 0.05:
                    bars += [
                        None,
                        make_bar(
                            day_offset,
                            1.0,
                            o=bars[0]["o"],
                            t=bars[0]["t"] + 86_399_999,
                            n=2**31,
                            v=-1e19,
                        ),
                    ]
                path = f"{rng.choice('aZé')}/{pair_index}_{day_offset}_{version}"
                yield make_rate_document(
                    pair, bars, make_timestamp(day_offset, hour), source_file=path
                )
    timestamps = [
        None,
        -1,
        -62_135_596_800_000,
        -62_135_596_800_001,
        253_402_300_799_999,
        253_402_300_800_000,
        -(2**63),
    ]
    yield make_rate_document(
        "FARUSD",
        [make_bar(0, 1.0, t=timestamp) for timestamp in timestamps],
        make_timestamp(0),
    )
    yield make_rate_document("FUTURE", [make_bar(400, 1.0)], make_timestamp(0))
    for day_offset, ticker in enumerate([None, "", "EURUSD", ":EURUSD:D"]):
        for results in (None, [], [make_bar(day_offset, 1.0)]):
            yield make_rate_document(
                "",
                results,
                make_timestamp(day_offset),
                ticker=ticker,
                source_file=f"odd_{day_offset}_{results}",
            )


def _generate_position_lines(rng: random.Random) -> Iterator[dict]:
    invalid_dates = [None, "", "2025-02-30", "2025-1-5", "05/01/2025"]
    invalid_dates += ["2025-01-05\n", " 2025-01-05", "0000-01-05", "2025-01-05T"]
    edge_case_sizes = [
        None,
        NAN,
        -INFINITY,
        0.0,
        -500.0,
        1200.0,
        800.0,
        1200.6,
        800.4,
        1092.6,
        728.4,
    ]
    for desk in DESKS:
        for pair in {"": ["NEWUSD"], "*": ["PEGUSD"]}.get(desk) or rng.sample(
            [*PAIRS, "NOQUOT", None], 12
        ):
            for day_offset in range(-5, LAST_DAY + 3):
                for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
                    size = (
                        rng.choice(edge_case_sizes)
                        if rng.random() < 0.15
                        else round(rng.uniform(700, 1300), 2)
                    )
                    (direction,) = rng.choices(
                        ["LONG", "SHORT", "FLAT", "long", None], [10, 7, 1, 1, 1]
                    )
                    ingested_at = make_timestamp(
                        day_offset,
                        rng.choice([6, 6, 6, 6, 18, 18, 24, 54, 102]),
                        rng.choice([0, 0, 0, -1, 1]),
                    )
                    file = rng.choice("ab")
                    row = make_position_line(
                        day_offset,
                        pair,
                        size,
                        direction,
                        desk=desk,
                        ingestion_time=ingested_at,
                        source_file=file,
                    )
                    yield row | (
                        {"date": rng.choice(invalid_dates)}
                        if rng.random() < 0.03
                        else {}
                    )


def _generate_rate_files(rng: random.Random) -> Iterator[dict]:
    bodies = ["", " \n", "[]", "null", "5"]
    bodies += [
        '{"ticker": "C:EURUSD"',
        '{"ticker": "C:EURUSD"} {}',
        "{'ticker': 'C:EURUSD'}",
    ]
    for pair in [*PAIRS, "NOQUOT"]:
        for index in rng.sample(range(LAST_DAY + 3), 4):
            field = rng.choice(["t", "c", "n", "vw", "C", "note"])
            overrides = {field: rng.choice(["1", True, None, [1], {"a": [[{"b": 1}]]}])}
            bars = [
                make_bar(index, round(rng.uniform(0.99, 1.01), 5)),
                make_bar(index - 9, 1, **overrides),
            ]
            bars += rng.choice([[], [], [None, 7, "x", [], {}, {"n": 1.5, "t": 2**70}]])
            response = {"ticker": f"C:{pair}", "results": bars, "status": "OK"}
            edge_cases = [
                {"ticker": 5},
                {"results": "none"},
                {"results": []},
                {"Results": None},
            ]
            response |= rng.choice([{}] * 12 + edge_cases)
            bodies.append(json.dumps(response, indent=rng.choice([None, 2])))
    for index, body in enumerate(bodies):
        modified_at = make_timestamp(rng.choice([356, 357, 358]), micros=750_000)
        yield landed(
            f"rates/feed {index % 3}+é/{index // 3}%20.json", body, modified_at
        )


def _generate_position_files(
    rng: random.Random, position_lines: list[dict]
) -> Iterator[dict]:
    edge_cases = [{"position_size": "ten"}, {"position_size": 7}, {"desk": 7}]
    edge_cases += [{"Desk": "x"}, {"generated_at": {}}, {"note": None}]
    for index in range(30):
        file_lines = rng.sample(
            ["", " \t", "export stopped", '{"date": "2025', "[{}]", "{}", "{}{}", "\f"],
            2,
        )
        for row in rng.sample(position_lines, 12):
            record = {
                name: row[name]
                for name in ("date", "currency_pair", "direction", "desk")
            }
            record |= {"position_size": round(rng.uniform(700, 1300), 2)} | rng.choice(
                [{}] * 9 + edge_cases
            )
            file_lines.append(json.dumps(record, ensure_ascii=index % 2 == 0))
        rng.shuffle(file_lines)
        body = rng.choice(["\n", "\r\n"]).join(file_lines) if index else ""
        yield landed(
            f"positions/{'late/' * (index % 2)}{index // 2}.json",
            body,
            make_timestamp(rng.choice([30, 356, 358])),
        )
