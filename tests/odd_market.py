"""A small market dataset of edge cases. All data, including the malformed files, is synthetic."""

import datetime as dt
import functools
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barwright.queries.performance import BENCHMARK_TICKER
from barwright.schemas import BAR, PRICES, TABLES

NAN = float("nan")
DAYS = [dt.date(2023, 11, 1) + dt.timedelta(n) for n in range(427)]
SESSIONS = [day for day in DAYS if day.weekday() < 5 and day != dt.date(2024, 5, 1)]

# The last two Autos tickers sort in opposite orders by code point and by UTF-16 code unit.
SECTORS = {
    "Lenders": [BENCHMARK_TICKER, "BANK", "bank", "BANK "],
    "Autos": ["É.X", "～", "😀"],
    "": ["", "All"],
    None: ["NOSECTOR"],
}


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write ``rows`` as one Parquet file with the schema of ``table_name``."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])), path
    )


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all tables to ``data_dir``; those missing from ``rows_by_table`` are written empty."""
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def make_bar(
    ticker: str | None, date: dt.date | None, close: float, **overrides
) -> dict:
    """Build an OHLCV bar with default prices derived from ``close``."""
    defaults = {
        "open": close + 0.25,
        "high": close + 1.0,
        "low": close - 1.0,
        "volume": 100,
    }
    return {
        "ticker": ticker,
        "date": date,
        "close": close,
        "adj_close": close,
        **defaults,
        **overrides,
    }


def utc(*parts: int) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


@functools.cache
def tables() -> dict[str, list[dict]]:
    """Generate all input tables, adding duplicates and shuffling rows where IDs may repeat."""
    rng = np.random.default_rng(7)

    def simulate_at_least_once_delivery(rows: list[dict], id_column: str) -> list[dict]:
        rows = [{**row, id_column: 2**33 + n} for n, row in enumerate(rows)]
        rows += rows[::9]
        return [rows[n] for n in rng.permutation(len(rows))]

    ticker_sectors = [
        (ticker, sector) for sector, tickers in SECTORS.items() for ticker in tickers
    ]
    ticker_sectors += [
        ("FLAT", "Still"),
        ("ZERO", "Lenders"),
        ("FALL", "lenders"),
        ("NOBARS", "Ghosts"),
    ]
    return {
        "daily_bars": simulate_at_least_once_delivery(_make_bars(rng), "bar_id"),
        "bar_updates": simulate_at_least_once_delivery(_make_updates(), "update_id"),
        "price_ticks": simulate_at_least_once_delivery(_make_ticks(rng), "tick_id"),
        "sector_changes": simulate_at_least_once_delivery(
            _make_sector_changes(), "change_id"
        ),
        "corporate_actions": simulate_at_least_once_delivery(
            _make_corporate_actions(), "action_id"
        ),
        "download_frames": _make_downloads(rng),
        "price_files": _make_price_files(),
        "sector_map": [
            {"ticker": ticker, "sector": sector} for ticker, sector in ticker_sectors
        ],
        "watchlists": _make_watchlists(),
        "trading_calendar": [
            {"date": day, "is_open": day in SESSIONS}
            for day in DAYS
            if day != SESSIONS[40]
        ],
    }


def _make_bars(rng: np.random.Generator) -> list[dict]:
    rows = []
    market_returns = rng.normal(0, 0.006, len(SESSIONS))
    for tickers in [*SECTORS.values(), ["UNMAPPED"]]:
        sector_returns = market_returns + rng.normal(0, 0.012, len(SESSIONS))
        for ticker in tickers:
            closes = 100 * np.cumprod(
                1 + sector_returns + rng.normal(0, 0.008, len(SESSIONS))
            )
            for n, (day, close) in enumerate(zip(SESSIONS, closes)):
                raw_close = close * 2 if ticker == "BANK" and n < 100 else close
                noisy_prices = {
                    "open": raw_close + rng.normal(),
                    "high": raw_close + 4 + rng.random(),
                }
                if rng.random() > 0.04 or n == len(SESSIONS) - 1:
                    rows.append(
                        make_bar(
                            ticker, day, raw_close, adj_close=close, **noisy_prices
                        )
                    )

    recent_days = SESSIONS[-30:]
    rows += [make_bar("FLAT", day, 0.1) for day in SESSIONS[-130:]]
    rows += [make_bar("RISE", day, 1.5**n) for n, day in enumerate(recent_days)]
    rows += [
        make_bar("FALL", day, 500.0 - n * n / 7) for n, day in enumerate(recent_days)
    ]
    zero_crossing_prices = [3.1, 0.0, -2.3, 4.7]
    rows += [
        make_bar("ZERO", day, zero_crossing_prices[n % 4] * (9 + n))
        for n, day in enumerate(recent_days)
    ]
    rows += [
        make_bar("ONE", recent_days[-1], 5.0),
        make_bar("TWO", recent_days[0], 5.0),
        make_bar("TWO", recent_days[5], 6.1),
    ]
    rows += [make_bar("RARE", day, 50 + 9 * rng.random()) for day in SESSIONS[::33]]
    rows += [
        make_bar("OLD", dt.date(1969, 12, 20) + dt.timedelta(n), 9 + n % 7 / 3)
        for n in range(25)
    ]
    # Friday, Sunday, Wednesday, Saturday, Tuesday: non-trading-day bars between missing sessions.
    rows += [
        make_bar("WEEKEND", dt.date(2024, 3, day), 7.0 + day)
        for day in (1, 3, 6, 9, 12)
    ]

    rows += [
        make_bar(BENCHMARK_TICKER, SESSIONS[170 + n % 60], 95 + 9 * rng.random())
        for n in range(600)
    ]
    valid_bar = make_bar("bank", SESSIONS[200], 77.0)
    rows += [{**valid_bar, name: None} for name in BAR.names]
    rows += [{**valid_bar, name: NAN} for name in PRICES]
    rows += [
        {**make_bar("NEVERGOOD", SESSIONS[3], 1.0), "low": NAN, "high": 0.5},
        make_bar("bank", SESSIONS[201], 80.0, high=70.0, volume=-5),
        make_bar("bank", SESSIONS[202], 81.0, open=0.0),
    ]
    return rows


def _make_updates() -> list[dict]:
    def make_tombstone(ticker, date):
        return {"ticker": ticker, "date": date, "withdrawn": True}

    rows = [
        make_bar("BANK", dt.date(2025, 1, 2), 120.0),
        make_bar("BANK", SESSIONS[35], 150.0),
        make_bar("BANK", SESSIONS[35], 160.0),
        make_bar("BANK", SESSIONS[35], NAN),
        make_bar("NEW", dt.date(2025, 1, 2), 10.0),
        make_bar("RARE", dt.date(2022, 6, 1), 44.0),
        make_bar("😀", SESSIONS[150], 90.0),
        make_tombstone("😀", SESSIONS[150]),
        make_tombstone("～", SESSIONS[150]),
        make_bar("～", SESSIONS[150], 91.0),
        *[make_tombstone("All", day) for day in SESSIONS[60:90] + SESSIONS[95:130:3]],
        *[make_tombstone("OLD", dt.date(1969, 12, day)) for day in range(20, 32)],
        make_tombstone("ONE", SESSIONS[-1]),
        make_tombstone("UNKNOWN", SESSIONS[0]),
        make_tombstone(None, SESSIONS[0]),
        make_bar("BANK", None, 1.0),
        make_bar("BANK", SESSIONS[300], 1.0, volume=None),
    ]
    return [{"withdrawn": False, "issued_at": utc(2025, 1, 3), **row} for row in rows]


def _make_ticks(rng: np.random.Generator) -> list[dict]:
    def make_tick(ticker, traded_at, price, volume=10, delay_seconds=1.0):
        received_at = traded_at + dt.timedelta(seconds=delay_seconds)
        return dict(
            ticker=ticker,
            traded_at=traded_at,
            price=price,
            volume=volume,
            received_at=received_at,
        )

    noon = utc(2024, 12, 30, 12)
    rows = [make_tick(BENCHMARK_TICKER, noon, 100 + rng.normal()) for _ in range(300)]
    for ticker in (BENCHMARK_TICKER, "BANK", "", "NOSECTOR", "NOBARS"):
        for offset_seconds in rng.uniform(0, 2 * 86_400, 220):
            traded_at = utc(2024, 12, 29, 18) + dt.timedelta(seconds=offset_seconds)
            delay_seconds = rng.choice(
                [0.5, -1, 600, 600.000001, 90_000], p=[0.8] + [0.05] * 4
            )
            price = 100 * np.exp(rng.normal(0, 0.2))
            rows.append(
                make_tick(
                    ticker,
                    traded_at,
                    price,
                    int(rng.integers(1, 99)),
                    float(delay_seconds),
                )
            )
    gap_offsets = (0, 600, 1200.000001, 1201)
    rows += [
        make_tick("TWO", noon + dt.timedelta(seconds=s), 6.1 * 1.02)
        for s in gap_offsets
    ]
    rows += [
        make_tick("FLAT", noon + dt.timedelta(seconds=s), 0.1, 3) for s in range(30)
    ]
    epoch = utc(1970, 1, 1)
    rows += [
        make_tick("OLD", epoch + dt.timedelta(seconds=s), 20.0)
        for s in (-700.5, -0.5, 0)
    ]
    rows += [make_tick("ZERO", utc(2024, 12, day, 9), 5.0) for day in range(23, 31)]
    rows += [make_tick("BANK", noon, price) for price in (None, NAN, 0.0, -1.0)]
    rows += [make_tick("BANK", noon, 1.0, volume) for volume in (None, 0, -1)]
    return [*rows, make_tick(None, noon, 1.0)]


def _make_sector_changes() -> list[dict]:
    changes = [
        ("BANK", "Autos", SESSIONS[200]),
        ("BANK", "Autos", SESSIONS[20]),
        ("BANK", "Lenders", SESSIONS[250]),
        ("bank", "Lenders", SESSIONS[10]),
        ("É.X", "Wrong", SESSIONS[50]),
        ("É.X", None, SESSIONS[50]),
        ("É.X", None, SESSIONS[60]),
        ("UNMAPPED", "Autos", dt.date(2024, 6, 2)),
        ("UNDATED", "Autos", None),
        ("😀", "Lenders", None),
    ]
    return [
        dict(zip(("ticker", "sector", "effective_date"), change)) for change in changes
    ]


def _make_corporate_actions() -> list[dict]:
    actions = [
        ("BANK", SESSIONS[100], "split", 20.0),
        ("BANK", SESSIONS[100], "split", 2.0),
        ("BANK", SESSIONS[100], "dividend", 1.0),
        ("BANK", dt.date(2024, 8, 4), "split", 0.1),
        ("BANK", SESSIONS[250], "split", 3.0),
        ("BANK", SESSIONS[250], "split", None),
        ("BANK", SESSIONS[251], "split", NAN),
        ("BANK", SESSIONS[252], "Split", 2.0),
        ("BANK", None, "split", 2.0),
        ("NOBARS", SESSIONS[5], "split", 2.0),
        *[("😀", day, "dividend", 0.5) for day in DAYS[::2]],
        *[("～", day, "buyback", 0.5) for day in DAYS[::2]],
    ]
    return [
        dict(zip(("ticker", "ex_date", "kind", "amount"), action)) for action in actions
    ]


def _make_downloads(rng: np.random.Generator) -> list[dict]:
    def make_quote(ticker, close, **overrides):
        return make_bar(ticker, None, close, **{"volume": 100.0, **overrides})

    frames = [
        (
            1,
            utc(*day.timetuple()[:3]),
            [make_quote(t, 50 + rng.normal()) for t in ("BANK", "OTHER")],
        )
        for day in SESSIONS[:90]
    ]
    frames += [
        (
            2,
            utc(2024, 1, 2),
            [make_quote("BANK", 1.0), make_quote("BANK", 2.0, volume=-7.9)],
        ),
        (2, utc(2024, 1, 3), [make_quote("BANK", 3.0), make_quote("OTHER", NAN)]),
        (
            2,
            utc(2024, 1, 3, 23, 30),
            [make_quote("BANK", 4.0, volume=7.9), None, make_quote(None, 1.0)],
        ),
        (2, utc(2024, 1, 4), [make_quote("BANK", 5.0, volume=NAN)]),
        (3, utc(2014, 12, 31, 23, 59, 59), [make_quote("EDGE", 1.0)]),
        (3, utc(2015, 1, 1), [make_quote("EDGE", 2.0)]),
        (3, utc(2024, 12, 31, 23, 59, 59), [make_quote("EDGE", 3.0)]),
        (3, utc(2025, 1, 1), [make_quote("EDGE", 4.0)]),
        (4, utc(2018, 1, 1), [make_quote("EDGE", NAN)]),
        (4, utc(2019, 1, 1), []),
        (4, utc(2020, 1, 1), None),
    ]
    return [
        dict(zip(("download_id", "date", "bars"), frame))
        for frame in frames + frames[::7]
    ]


def _make_price_files() -> list[dict]:
    # The malformed CSV files and the HTML error page are synthetic test data.
    header = "Date,Open,High,Low,Close,Adj Close,Volume"
    line = "2024-02-29,1,2.5,-0.5,2,1.75,300"
    bodies = [
        f"{header}\n{line}\n\n{line}\n{header}\n2024-03-01,1,2\n{line},9",
        f"\ufeff{header}\r\n{line}\r\n\r\n2024-03-01,,null,,3,,\r\n{line}\r",
        "note,VOLUME,close,date\nx,-5,3.25,2024-01-02\n,1234567890123456789,1,2024-01-03",
        "date,close\n2023-02-29,1\n2024-1-2,1\n02-01-2024,1\nnull,1\n2024-01-02 ,1\n0000-01-01,1",
        "date,close\n"
        + "\n".join(f"2024-01-02,{p}" for p in ("1.", ".5", "1e3", "+1", " 1", "٣")),
        "date,close,adj close,Adj_Close\n2024-01-02,1,1,1",
        "date,open\n2024-01-02,1",
        "<html>\nToo many requests\n</html>",
        header,
        "",
        None,
        "Date,Close,,,note,note\n2024-01-02,1,,,a,b",
    ]
    files = [
        {"file_id": n, "ticker": f"F{n}", "body": body} for n, body in enumerate(bodies)
    ]
    return [*files, {"file_id": 99, "ticker": None, "body": bodies[0]}]


def _make_watchlists() -> list[dict]:
    sector_tickers = [ticker for tickers in SECTORS.values() for ticker in tickers]
    watchlists = [
        sector_tickers + ["FLAT", "RISE", "ZERO", "ONE", "TWO", "OLD", "RARE"],
        ["BANK", "BANK", None, "UNKNOWN", BENCHMARK_TICKER],
        ["ONE"],
        ["ONE", "TWO"],
        ["UNKNOWN", None],
        [],
        None,
    ]
    return [
        {"list_id": n, "title": None, "tickers": tickers}
        for n, tickers in enumerate(watchlists)
    ]
