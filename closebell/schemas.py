"""Explicit schemas for every feed, staged dataset and published table. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _documented_field(
    name: str, data_type: DataType, description: str, required: bool = False
) -> StructField:
    return StructField(
        name, data_type, nullable=not required, metadata={"comment": description}
    )


# ``src_seq`` is a row's unique sequence number in its feed. Among duplicates, "first" means the lowest ``src_seq``.
FEED_SCHEMAS = {
    "rates_raw": _build_schema(src_seq=_LONG, data=_TEXT, valor=_TEXT),
    "listings_raw": _build_schema(
        src_seq=_LONG,
        country=_TEXT,
        name=_TEXT,
        full_name=_TEXT,
        isin=_TEXT,
        currency=_TEXT,
        symbol=_TEXT,
    ),
    "profiles_raw": _build_schema(
        src_seq=_LONG, requested_ticker=_TEXT, payload=_TEXT, fetched_at=_TIME
    ),
    "quotes_raw": _build_schema(
        src_seq=_LONG,
        date=_DATE,
        ticker=_TEXT,
        open=_DOUBLE,
        high=_DOUBLE,
        low=_DOUBLE,
        close=_DOUBLE,
        volume=_LONG,
        fetched_at=_TIME,
    ),
    "quote_revisions": _build_schema(
        revision_id=_LONG,
        change_type=_TEXT,
        date=_DATE,
        ticker=_TEXT,
        close=_DOUBLE,
        volume=_LONG,
        received_at=_TIME,
    ),
    "history_files": _build_schema(
        file_id=_LONG, ticker=_TEXT, body=_TEXT, fetched_at=_TIME
    ),
    "dividends_raw": _build_schema(
        src_seq=_LONG, date=_DATE, ticker=_TEXT, amount=DecimalType(18, 6)
    ),
    "splits_raw": _build_schema(src_seq=_LONG, date=_DATE, ticker=_TEXT, ratio=_DOUBLE),
}

STAGED_SCHEMAS = {
    "rates": _build_schema(
        src_seq=_LONG, date=_DATE, ticker=_TEXT, daily_variation=_DOUBLE
    ),
    "listings": _build_schema(
        src_seq=_LONG,
        country=_TEXT,
        name=_TEXT,
        full_name=_TEXT,
        isin=_TEXT,
        currency=_TEXT,
        ticker=_TEXT,
    ),
    "profiles": _build_schema(
        src_seq=_LONG,
        city=_TEXT,
        state=_TEXT,
        country=_TEXT,
        industry=_TEXT,
        sector=_TEXT,
        ticker=_TEXT,
    ),
    "quotes": _build_schema(
        src_seq=_LONG, date=_DATE, ticker=_TEXT, close=_DOUBLE, volume=_LONG
    ),
}

# The natural key of each staged dataset, unique unless a row is delivered more than once.
STAGED_KEYS = {
    "rates": ("date", "ticker"),
    "listings": ("ticker",),
    "profiles": ("ticker",),
    "quotes": ("date", "ticker"),
}

REGISTRY = StructType(
    [
        _documented_field(
            "country", _TEXT, "Country of the exchange that lists the instrument."
        ),
        _documented_field(
            "name", _TEXT, "Short name under which the instrument is listed."
        ),
        _documented_field("full_name", _TEXT, "Legal name of the issuer."),
        _documented_field(
            "isin", _TEXT, "International securities identification number."
        ),
        _documented_field(
            "currency", _TEXT, "Currency in which the instrument trades."
        ),
        _documented_field(
            "ticker",
            _TEXT,
            "Exchange symbol followed by the market's suffix.",
            required=True,
        ),
        _documented_field("city", _TEXT, "City of the issuer's head office."),
        _documented_field("state", _TEXT, "State of the issuer's head office."),
        _documented_field(
            "industry", _TEXT, "The issuer's line of business within its sector."
        ),
        _documented_field(
            "sector", _TEXT, "Broad sector of the economy in which the issuer works."
        ),
    ]
)

PRICES = StructType(
    [
        _documented_field("date", _TEXT, "Trading day, as yyyy-MM-dd.", required=True),
        _documented_field(
            "ticker",
            _TEXT,
            "Ticker of the asset, or the name of the benchmark.",
            required=True,
        ),
        _documented_field(
            "close",
            _DOUBLE,
            "Unadjusted closing price; absent on benchmark rows.",
            required=True,
        ),
        _documented_field("volume", _DOUBLE, "Number of shares traded."),
        _documented_field(
            "daily_variation",
            _DOUBLE,
            "Return since the previous close, or the day's rate, as a fraction.",
        ),
        _documented_field("prev_close", _DOUBLE, "Close on the ticker's previous row."),
        _documented_field(
            "daily_factor",
            _DOUBLE,
            "Close over previous close; 1 where undefined and on benchmark rows.",
        ),
        _documented_field("year", _LONG, "Calendar year of the trading day."),
        _documented_field(
            "month", _LONG, "Calendar month of the trading day, 1 to 12."
        ),
        _documented_field("day", _LONG, "Day of the month, 1 to 31."),
        _documented_field(
            "month_accumulated_variation",
            _DOUBLE,
            "Compounded month-to-date return, in percent.",
        ),
        _documented_field(
            "year_accumulated_variation",
            _DOUBLE,
            "Compounded year-to-date return, in percent.",
        ),
        _documented_field(
            "month_accumulated_factor",
            _DOUBLE,
            "What 1 invested at the start of the month is worth.",
        ),
        _documented_field(
            "year_accumulated_factor",
            _DOUBLE,
            "What 1 invested at the start of the year is worth.",
        ),
    ]
)

# The price columns used by reports; the others are intermediate calculations.
REPORTED_PRICES = StructType(
    [
        PRICES[name]
        for name in (
            "date",
            "year",
            "month",
            "day",
            "ticker",
            "close",
            "volume",
            "daily_factor",
            "month_accumulated_factor",
            "year_accumulated_factor",
        )
    ]
)

MARKET_WIDE = StructType(
    [*REGISTRY, *(field for field in REPORTED_PRICES if field.name != "ticker")]
)

DAILY_QUOTES = StructType(
    [
        _documented_field(
            "src_seq",
            _LONG,
            "Position in the quote feed of the row that was kept.",
            required=True,
        ),
        _documented_field("date", _DATE, "Trading day.", required=True),
        REGISTRY["ticker"],
        _documented_field("open", _DOUBLE, "Unadjusted opening price."),
        _documented_field("high", _DOUBLE, "Unadjusted highest price of the day."),
        _documented_field("low", _DOUBLE, "Unadjusted lowest price of the day."),
        _documented_field("close", _DOUBLE, "Unadjusted closing price."),
        _documented_field("volume", _LONG, "Number of shares traded."),
    ]
)

QUOTE_VERSIONS = StructType(
    [
        REGISTRY["ticker"],
        DAILY_QUOTES["date"],
        _documented_field(
            "version_no",
            _LONG,
            "Number of the version among those of its quote, from 1.",
            required=True,
        ),
        DAILY_QUOTES["close"],
        DAILY_QUOTES["volume"],
        _documented_field(
            "known_from",
            _TIME,
            "First instant at which this version was the known one.",
            required=True,
        ),
        _documented_field(
            "known_to",
            _TIME,
            "First instant at which it no longer was; absent while it stands.",
        ),
    ]
)

ANSWERS = StructType(
    [
        _documented_field(
            "question",
            _TEXT,
            "What is asked, such as best_asset or sector_by_return.",
            required=True,
        ),
        _documented_field(
            "subject",
            _TEXT,
            "The ticker or sector concerned; absent for the assets without a sector.",
        ),
        _documented_field(
            "value",
            _DOUBLE,
            "A return in percent, a number of assets, or cash per share.",
        ),
        _documented_field(
            "place",
            _LONG,
            "Rank among the question's rows, highest value first; absent without a value.",
        ),
    ]
)
