"""Generators for a small market dataset with frequent data quality issues of every kind.

All data is synthetic, including the truncated payloads and corrupted files.
"""

import json
import math
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

_EDGE_CASE_SYMBOLS = ["aaa3", "AAA3 ", 'Ü,"\n3', "", "NA", "😀", "ｚ"]
_SYMBOLS = [
    "HOT3",
    "AAA3",
    "AAA4",
    "BBB3",
    "CCC3",
    "DDD3",
    "EEE3",
    "FLAT3",
    *_EDGE_CASE_SYMBOLS,
]
_LISTED_TICKERS = [f"{symbol}.SA" for symbol in _SYMBOLS]
_TICKERS = [*_LISTED_TICKERS, "ELSE.MX", "CDI", None]
_EDGE_CASE_TEXTS = [
    "na",
    " x ",
    'a,"b"',
    "back\\",
    '\\"',
    "1\n2",
    "1\r\n2",
    "end\r",
    "ç€😀",
    "#",
]
_TEXTS = [None, "", "NA", "N/A", "null", "NaN", *_EDGE_CASE_TEXTS]
_HEADERS = [
    "Date,Adj Close,Close,Volume",
    "volume, CLOSE ,date",
    "Date,Close,Close",
    "Note,Date,Close",
    "Date,Adj Close",
]
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_EDGE_CASE_PRICES = [None, math.nan, 0.0, 0.0, -2.5, math.inf]
_DAYS = [date(2021, 12, 20) + timedelta(offset) for offset in range(480)]


def generate_messy_feeds(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every feed in random order. Quotes are skewed: a third belong to one ticker."""
    rng = Random(seed)
    quotes = _generate_quotes(rng)
    feeds = {
        "rates_raw": _generate_rates(rng),
        "listings_raw": _generate_listings(rng),
        "profiles_raw": _generate_profiles(rng),
        "quotes_raw": quotes,
        "quote_revisions": _generate_revisions(rng, quotes),
        "history_files": _generate_history_files(rng, quotes),
        "dividends_raw": _generate_events(
            rng,
            "amount",
            [None, *map(Decimal, ("0", "-1", "0.25", "0.25", "0.100001"))],
        ),
        "splits_raw": _generate_events(
            rng, "ratio", [None, 0.0, math.nan, math.inf, -2.0, 2.0, 0.5, 1.1]
        ),
    }
    for rows in feeds.values():
        rng.shuffle(rows)
    return feeds


def _evening_timestamp(day: date) -> datetime:
    return datetime.combine(day, time(23, 30))


def _generate_rates(rng: Random) -> list[dict]:
    rows = [
        {"data": date_str, "valor": "0.04"}
        for date_str in (None, "", "31/02/2022", "2022-03-04", "1/1/22", "4/3/2022 x")
    ]
    for day in _DAYS:
        for _ in range(
            rng.choice([0, 1, 1, 1, 1, 2]) * (day.weekday() < 5) * (day.month != 6)
        ):
            date_str = rng.choice(
                [f"{day:%d/%m/%Y}", f" {day.day}/{day.month}/{day.year} "]
            )
            edge_case_rate = rng.choice(
                [
                    None,
                    "",
                    "n/d",
                    "NaN",
                    "Infinity",
                    "0,04",
                    "1d",
                    " 0.05 ",
                    "-0.01",
                    "0.0",
                ]
            )
            rows.append(
                {
                    "data": date_str,
                    "valor": (
                        edge_case_rate
                        if rng.random() < 0.15
                        else f"{rng.uniform(0, 0.1):.6f}"
                    ),
                }
            )
    return rows


def _generate_listings(rng: Random) -> list[dict]:
    countries = ["brazil"] * 4 + ["Brazil", "brazil ", "mexico", None]
    pairs = [("brazil", symbol) for symbol in [*_SYMBOLS, "UNQUOTED3", None, None]]
    pairs += [
        (rng.choice(countries), rng.choice(["HOT3", "ELSE", *_SYMBOLS[:4]]))
        for _ in range(20)
    ]
    return [
        {
            "country": country,
            "symbol": symbol,
            "isin": rng.choice([None, "", "N/A", f"BR{rng.randrange(8)}"]),
            **{name: rng.choice(_TEXTS) for name in ("name", "full_name", "currency")},
        }
        for country, symbol in pairs
    ]


def _generate_profiles(rng: Random) -> list[dict]:
    rows = []
    for requested_ticker in ["HOT3.SA"] * 40 + rng.choices(_TICKERS, k=70):
        response = {
            "symbol": requested_ticker if rng.random() < 0.9 else rng.choice(_TICKERS),
            "city": rng.choice(
                [*_TEXTS, 12, True, {"a": [1, "x"]}]
                if rng.random() < 0.3
                else ["Porto"]
            ),
            "state": "ZQ",
            "country": "Luxembourg",
            "industry": rng.choice(["Lending", "Lending", "Ports"]),
            "sector": rng.choice(["Finance"] * 4 + ["Transport", "N/A"]),
            "Sector": "wrong case",
            "registrar": {"symbol": "NESTED.SA", "city": 'a "quoted" one'},
            "ratio": rng.choice([1.5, "1.5", "Infinity", "true", None, [], False]),
            "longBusinessSummary": rng.choice(
                ["Loans and cards.", "Ships and PORTS.", "", "...", "N/A"]
            ),
        }
        valid_json = json.dumps(
            {key: value for key, value in response.items() if rng.random() < 0.93}
        )
        bad_payloads = [
            None,
            "",
            "[]",
            "null",
            "{}",
            "busy",
            valid_json[:-1],
            valid_json[:40],
            f"{valid_json} x",
            valid_json * 2,
            f"[{valid_json}]",
        ]
        bad_payloads += [f"{valid_json},{valid_json}", valid_json.replace('"', "'")]
        bad_payloads += [
            f' {valid_json[:-1]}, "sector": null, "n": {{"a": 1, "a": 2}}}}\n'
        ]
        payload = rng.choice(bad_payloads) if rng.random() < 0.3 else valid_json
        fetched_at = _evening_timestamp(rng.choice(_DAYS[::12]))
        rows.append(
            {
                "requested_ticker": requested_ticker,
                "payload": payload,
                "fetched_at": fetched_at,
            }
        )
    return rows


def _generate_quotes(rng: Random) -> list[dict]:
    rows = []
    for ticker in _TICKERS:
        close, error_rate, quote_probability = (
            20.0,
            rng.choice([0, 0.01, 0.1]),
            rng.choice([0.03, 0.9, 0.95, 1, 1]),
        )
        gap_start = rng.randrange(len(_DAYS))
        for day in _DAYS[:gap_start] + _DAYS[gap_start + 70 :]:
            if rng.random() > (quote_probability if day.weekday() < 5 else 0.02):
                continue
            if ticker != "FLAT3.SA" and rng.random() < 0.6:
                close = round(close * math.exp(rng.gauss(0, 0.05)), 2) or 1.0
            bar = {
                "open": close,
                "high": close * 1.02,
                "low": close * 0.97,
                "close": close,
            }
            bar = {
                name: (
                    rng.choice(_EDGE_CASE_PRICES)
                    if rng.random() < error_rate
                    else price
                )
                for name, price in bar.items()
            }
            volume = rng.choice([None, 0, -5, *rng.sample(range(1, 10**6), 7)])
            fetched_at = _evening_timestamp(
                day + timedelta(rng.choice([0, 0, 0, 1, 7, 8, 90, -1]))
            )
            rows.append(
                {
                    "ticker": ticker,
                    "date": day,
                    **bar,
                    "volume": volume,
                    "fetched_at": fetched_at,
                }
            )
    hot_key_rows = [row for row in rows if row["ticker"] == "HOT3.SA"]
    duplicates = rng.choices(hot_key_rows, k=len(rows) // 2) + rng.choices(rows, k=200)
    overrides = [
        {},
        {},
        {"close": 19.0},
        {"close": None},
        {"volume": 1},
        {"date": None},
    ]
    return rows + [{**row, **rng.choice(overrides)} for row in duplicates]


def _generate_revisions(rng: Random, quotes: list[dict]) -> list[dict]:
    new_days = [
        None,
        *_DAYS[::40],
        date(2023, 12, 29),
        date(2024, 1, 2),
        date(2024, 1, 3),
    ]
    targets = rng.choices(
        [quote for quote in quotes if quote["ticker"] in _TICKERS[::2]], k=40
    )
    for _ in range(30):
        targets.append(
            {
                "ticker": rng.choice(_TICKERS[3:]),
                "date": rng.choice(new_days),
                "close": 21.0,
            }
        )
    rows = [
        {
            "revision_id": revision_id,
            "change_type": rng.choice(
                ["upsert"] * 5 + ["delete"] * 3 + ["UPSERT", "hold", None]
            ),
            "ticker": target["ticker"],
            "date": target["date"],
            "close": rng.choice([target["close"]] * 4 + [22.5] * 6 + _EDGE_CASE_PRICES),
            "volume": target.get("volume"),
            "received_at": datetime(2024, 1, rng.randint(2, 13)),
        }
        for revision_id, target in enumerate(rng.choices(targets, k=160))
    ]
    return rows + rng.choices(rows, k=20)


def _generate_history_files(rng: Random, quotes: list[dict]) -> list[dict]:
    files = [
        {"ticker": "AAA3.SA", "body": body}
        for body in (None, "", "No history", "\nDate,Close\n2022-01-03,1")
    ]
    for ticker in rng.choices(_TICKERS, k=40):
        header, field_format, lines = (
            rng.choice(_HEADERS),
            rng.choice(["{}", '"{}"', ' " {} " ']),
            [],
        )
        for quote in rng.choices(
            [quote for quote in quotes if quote["ticker"] == ticker], k=30
        ):
            day = rng.choice([quote["date"], quote["date"], rng.choice(_DAYS)])
            field_factories = {
                "date": lambda: rng.choice(
                    [day] * 6 + [f"{day} 00:00:00-03:00", "2022-02-30", "3/1/2022", ""]
                ),
                "close": lambda: rng.choice(
                    [quote["close"]] * 4 + [20.5, "1e1", "NA", "", "--", "1,5"]
                ),
                "volume": lambda: rng.choice(["1200.0", 7, "null", ""]),
            }
            values = [
                field_factories.get(name.strip().lower(), lambda: 99)()
                for name in header.split(",")
            ]
            line = ",".join(field_format.format(value) for value in values)
            lines.append(
                rng.choice(
                    [line] * 12 + ["", header, f"{line},1", line.rpartition(",")[0]]
                )
            )
        body = rng.choice(["", _BYTE_ORDER_MARK]) + rng.choice(["\n", "\r\n"]).join(
            [header, *lines]
        )
        files.append({"ticker": ticker, "body": body})
    return files


def _generate_events(rng: Random, column: str, values: list) -> list[dict]:
    keys = [(rng.choice(_TICKERS), rng.choice([None, *_DAYS[::5]])) for _ in range(90)]
    sampled_keys = rng.choices(keys, k=150)
    return [
        {"ticker": ticker, "date": day, column: rng.choice(values)}
        for ticker, day in sampled_keys
    ]
