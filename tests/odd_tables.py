"""Generate a small dataset dense in edge cases: ties, boundary values, nulls, duplicates and DST transitions.

All data is synthetic, including the malformed files and SQL statements.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from barlake.schemas import BAR_PRICE_COLUMNS, RAW_PRICE_COLUMNS
from barlake.sources.inputs import INPUT_SCHEMAS
from tests.builders import make_arrow_table, at, bar, day, ticker

# The last two symbols sort in opposite orders by code point and by UTF-16 code unit.
STORED_SYMBOLS = [
    "AAA",
    "AAA-B",
    "aaa",
    "BTC-X",
    "ZUBTCA-USD",
    "FLAT",
    "OLD",
    "ONE",
    "ORPHAN",
    "É1",
    "Ａ",
    "\U0001d400",
]
TICKER_NAMES = {
    "AAA": "Élan d'Or",
    "AAA-B": "Élan d'Or",
    "OLD": " aaa ",
    "NEW": "Wide_ETF",
    "FUND": "A very long name ETF!",
}
WATCHLIST_SYMBOLS = [*STORED_SYMBOLS[1:], "NEW", "FUND", "X" * 21, "LONG", "SILENT"]
SYMBOLS = [*STORED_SYMBOLS, *WATCHLIST_SYMBOLS[-5:-1], " AAA", "NOBODY"]

EDGE_CASE_PRICES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -3.0,
    4.9e-5,
    5e-5,
    -4.9e-5,
    -5e-5,
    1.5e-4,
    100.12345,
]
EDGE_CASE_PRICES += [99999999.99994, 99999999.99995, -1e8, 1e300]

# New York DST transitions: 02:30 does not exist on the first date, and 01:30 occurs twice on the second.
BASE_TIMESTAMPS = [
    at("2025-03-09 01:30"),
    at("2025-11-02 00:30"),
    at("2025-12-31 23:00"),
    at("2026-02-02 17:30"),
]

LATEST_VALUE_SQL = "select {field}\nFROM fact_ohlcv  WHERE symbol = '{symbol}' AND date < CURRENT_DATE ORDER BY date DESC LIMIT 1"
COMPLETIONS = [
    None,
    " \n",
    LATEST_VALUE_SQL,
    f"```SQL\n{LATEST_VALUE_SQL};\n```\x0b",
    f"Here you are:\n```\n{LATEST_VALUE_SQL}```",
    f"{LATEST_VALUE_SQL}0",
    "SELECT {field} FROM fact_ohlcv f, dim_time d WHERE f.symbol IN ('{symbol}', 'it''s', 1.5) LIMIT 51 -- isn't",
    "WITH a AS (SELECT f.* FROM fact_ohlcv f) SELECT {field} FROM a LIMIT 51",
    'SELECT max({field}) FROM "fact_ohlcv" WHERE symbol = \'{symbol}',
    "(SELECT name FROM Dim_Tickers WHERE name IN ('a -- b', 'c;') AND avg_volume > 10.5 LIMIT 100)",
    "SELECT count(*) FROM fact_ohlcv",
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Generate all input tables, write them to `output_dir` and return its path."""
    random = Random(seed)
    generators = {
        "watchlist": _generate_watchlist,
        "dim_tickers": _generate_tickers,
        "fact_ohlcv": _generate_bars,
        "raw_bars": _generate_raw_bars,
        "provider_files": _generate_provider_files,
        "bar_corrections": _generate_corrections,
        "agent_requests": _generate_requests,
        "price_lookups": _generate_lookups,
        "model_versions": _generate_model_versions,
        "forecasts": _generate_forecasts,
        "forecast_feedback": _generate_feedback,
    }
    return write_tables(
        output_dir, **{name: generate(random) for name, generate in generators.items()}
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `output_dir` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _maybe_edge_case(random: Random, default, *edge_cases):
    return default if random.random() < 0.88 else random.choice(edge_cases)


def _add_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + random.choices(rows, k=len(rows) // 10)
    return random.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_timestamp(random: Random) -> datetime:
    return random.choice(BASE_TIMESTAMPS) + timedelta(
        minutes=30 * random.randrange(8), microseconds=random.choice([0, 0, 1])
    )


def _generate_date(random: Random) -> date:
    recent_date = day("2026-02-07") - timedelta(
        days=random.randrange(random.choice([12, 500]))
    )
    return _maybe_edge_case(
        random,
        recent_date,
        day("2019-12-31"),
        day("2020-01-01"),
        day("2026-12-31"),
        day("2027-01-01"),
    )


def _generate_ohlcv(random: Random, price_columns: list[str]) -> dict:
    prices = {
        column: _maybe_edge_case(
            random,
            random.choice([90.0, 100.0, 110.00004, 110.00005]),
            *EDGE_CASE_PRICES,
        )
        for column in price_columns
    }
    return prices | {
        "volume": _maybe_edge_case(random, random.randrange(3), None, -1, 10**15)
    }


def _generate_watchlist(_: Random) -> list[dict]:
    names = TICKER_NAMES | {"LONG": "n" * 101, "ONE": "one_etf"}
    return [
        {"symbol": symbol, "name": names.get(symbol, f"{symbol} Works")}
        for symbol in WATCHLIST_SYMBOLS
    ]


def _generate_tickers(random: Random) -> list[dict]:
    return [
        ticker(
            symbol,
            name=TICKER_NAMES.get(symbol, f"{symbol} Works"),
            market=random.choice(["Equity", "Crypto"]),
            sector=random.choice(["Tech", "Tech", "Tech", "tech", None]),
            first_date=random.choice([None, day("2024-02-27")]),
            created_at=random.choice([None, at("2025-03-09 02:30")]),
        )
        for symbol in [*STORED_SYMBOLS, "NEW"]
        if symbol != "ORPHAN"
    ]


def _generate_bars(random: Random) -> list[dict]:
    dates = [day("2024-02-27") + timedelta(days=offset) for offset in range(708)]
    market_returns = {bar_date: random.gauss(0, 0.02) for bar_date in dates}
    rows = [
        bar("ONE", "2025-05-05"),
        bar("OLD", "2019-12-29"),
        bar("OLD", "2020-01-03", 90),
        bar("aaa", "2027-01-02"),
    ]
    for symbol in sorted(set(STORED_SYMBOLS) - {"ONE", "OLD"}):
        price_level = 100.0
        decimal_places = random.choice([0, 2, 4])
        for bar_date in dates[random.choice([0, 400]) : random.choice([600, 702, 708])]:
            price_level *= (
                1
                if symbol == "FLAT"
                else math.exp(market_returns[bar_date] + random.gauss(0, 0.008))
            )
            if random.random() < 0.05 or (
                bar_date.weekday() > 4 and "BTC" not in symbol
            ):
                continue
            price = round(price_level, decimal_places)
            close_price = (
                _maybe_edge_case(random, price, 0, -price, 10 * price, "0.0001")
                if symbol == "BTC-X"
                else price
            )
            high_price = _maybe_edge_case(
                random, price + random.randrange(9) / 200, price - 1
            )
            low_price = _maybe_edge_case(random, price, 0)
            open_price = _maybe_edge_case(random, price, 0, price - 1)
            volume = random.randrange(5)
            rows.append(
                bar(
                    symbol,
                    bar_date,
                    close_price,
                    volume,
                    open_price=open_price,
                    high_price=high_price,
                    low_price=low_price,
                )
            )
    return [
        row | {"adj_close": _maybe_edge_case(random, row["adj_close"], None)}
        for row in random.sample(rows, len(rows))
    ]


def _generate_raw_bars(random: Random) -> list[dict]:
    rows = []
    for _ in range(2000):
        daily_timestamp = at(str(_generate_date(random)))
        default_timestamps = random.choice(
            [(daily_timestamp, None), (None, _generate_timestamp(random))]
        )
        timestamps = _maybe_edge_case(
            random,
            default_timestamps,
            (daily_timestamp, _generate_timestamp(random)),
            (None, None),
        )
        landed_at = at("2026-02-01 18:00") + timedelta(
            days=random.randrange(7), microseconds=random.randrange(2)
        )
        metadata = {
            "symbol": random.choice(SYMBOLS),
            "date": timestamps[0],
            "datetime": timestamps[1],
            "landed_at": landed_at,
        }
        rows.append(
            metadata | _generate_ohlcv(random, [*RAW_PRICE_COLUMNS, "adj_close"])
        )
    return _add_duplicates(random, rows)


def _generate_provider_files(random: Random) -> list[dict]:
    def generate_field(column: str) -> str:
        if column.startswith("Date"):
            return _maybe_edge_case(
                random,
                f"{_generate_date(random)} 23:30:00-05:00",
                "2025-02-29",
                "2025-1-5",
                "",
                " 2025-01-05",
            )
        if column == "Volume":
            return _maybe_edge_case(
                random, "12", "-3", "1.0", "9223372036854775808", "", "7\r"
            )
        return _maybe_edge_case(
            random,
            "10.00005",
            "-0.00005",
            "1e3",
            "NaN",
            "1,5",
            ".5",
            "5.",
            " 5",
            "99999999.99995",
            "007",
        )

    rows = []
    for file_id in range(60):
        columns = [
            *random.choice([["Date"], ["Datetime"], ["Date", "Datetime"]]),
            "Open",
            "High",
            "Low",
            "Close",
        ]
        columns += _maybe_edge_case(
            random, ["Volume", "Adj Close"], ["volume"], ["Volume", "Close"]
        )
        random.shuffle(columns)
        lines = [",".join(columns)]
        lines += [
            _maybe_edge_case(
                random, ",".join(map(generate_field, columns)), "", lines[0]
            )
            for _ in range(random.randrange(12))
        ]
        newline = random.choice(["\n", "\r\n"])
        body = _maybe_edge_case(
            random,
            newline.join(lines) + random.choice(["", newline]),
            None,
            "",
            "<html>Busy</html>",
        )
        rows.append(
            {
                "file_id": file_id,
                "symbol": random.choice(SYMBOLS),
                "landed_at": _generate_timestamp(random),
                "body": body,
            }
        )
    return rows


def _generate_corrections(random: Random) -> list[dict]:
    rows = [
        {
            "correction_id": correction_id,
            "symbol": _maybe_edge_case(random, random.choice(SYMBOLS), None),
            "date": _maybe_edge_case(random, _generate_date(random), None),
            "issued_at": random.choice(BASE_TIMESTAMPS),
            **_generate_ohlcv(random, [*BAR_PRICE_COLUMNS, "adj_close"]),
        }
        for correction_id in range(400)
    ]
    return _add_duplicates(random, rows)


def _generate_requests(random: Random) -> list[dict]:
    rows = []
    for request_id in range(150):
        symbol = random.choice([*SYMBOLS, "DROP"])
        template = random.choice(COMPLETIONS)
        rows.append(
            {
                "request_id": request_id,
                "user_id": _maybe_edge_case(random, random.randrange(4), None),
                "asked_at": _generate_timestamp(random),
                "question": _maybe_edge_case(
                    random, f"Prix {symbol} hier ?", None, "", "?!"
                ),
                "completion": template
                and template.format(
                    field=random.choice(BAR_PRICE_COLUMNS).upper(), symbol=symbol
                ),
            }
        )
    return _add_duplicates(random, rows)


def _generate_lookups(random: Random) -> list[dict]:
    rows = [
        {
            "lookup_id": lookup_id,
            "asked_at": _generate_timestamp(random),
            "term": _maybe_edge_case(
                random,
                random.choice([*SYMBOLS, " ÉLAN D'OR "]),
                None,
                " ",
                "Elan d'Or",
                "AAA\t",
            ),
            "from_date": _maybe_edge_case(
                random, _generate_date(random), None, date.min
            ),
            "to_date": _maybe_edge_case(random, _generate_date(random), None, date.max),
        }
        for lookup_id in range(300)
    ]
    return _add_duplicates(random, rows)


def _generate_model_versions(random: Random) -> list[dict]:
    def generate_weights() -> dict:
        sizes = {"input_w": 8, "hidden_w": 16, "gate_bias": 8, "output_w": 2}
        return {
            name: [random.gauss(0, 1) for _ in range(size)]
            for name, size in sizes.items()
        }

    return [
        {
            "model_id": 10 - version_no,
            "model_name": f"model_{version_no % 2}",
            "version_no": version_no,
            "deployed_at": random.choice([*BASE_TIMESTAMPS[1:], None]),
            "lookback": _maybe_edge_case(random, 3 + version_no, None, 0),
            "units": 2,
            "weights": _maybe_edge_case(random, generate_weights(), None),
        }
        for version_no in range(10)
    ]


def _generate_forecasts(random: Random) -> list[dict]:
    rows = []
    for forecast_id in range(3000):
        made_at = _generate_timestamp(random)
        rows.append(
            {
                "forecast_id": forecast_id,
                "model_id": random.randrange(7),
                "symbol": _maybe_edge_case(random, random.choice(SYMBOLS), None),
                "made_at": made_at,
                "target_date": _maybe_edge_case(
                    random, made_at.date() + timedelta(days=random.randrange(10)), None
                ),
                "predicted_close": _maybe_edge_case(
                    random,
                    20.0 * random.randrange(3, 7),
                    None,
                    math.nan,
                    math.inf,
                    -1.0,
                ),
            }
        )
    return _add_duplicates(random, rows)


def _generate_feedback(random: Random) -> list[dict]:
    rows = [
        {
            "feedback_id": feedback_id,
            "forecast_id": _maybe_edge_case(random, random.randrange(40), None, -1),
            "user_id": _maybe_edge_case(random, random.randrange(5), None),
            "given_at": _generate_timestamp(random)
            + timedelta(days=random.choice([0, 7])),
            "rating": _maybe_edge_case(random, random.randint(1, 5), None, 0, 6),
            "remark": random.choice(
                [None, " \t", "?!", "Très bien", "很好", "far off " * 500]
            ),
        }
        for feedback_id in range(800)
    ]
    return _add_duplicates(random, rows)
