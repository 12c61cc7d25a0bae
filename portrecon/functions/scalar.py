"""Column expressions for keys, tickers, sides, prices and text formatting.

Accounting and master keys are compared the way the accounting database
compares them: case-insensitively and ignoring trailing blanks, so every
such comparison goes through :func:`norm`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: ColumnLike) -> Column:
    """Comparison key: upper-cased, trailing blanks removed."""
    return F.upper(F.rtrim(_col(c)))


def canonical_ticker(ticker: ColumnLike, exch: ColumnLike) -> Column:
    """Research-system ticker: bare for US listings, else ``ticker exch``.

    Null when the ticker or the exchange code is null.
    """
    ticker, exch = _col(ticker), _col(exch)
    return F.when(norm(exch) == "US", ticker).otherwise(F.concat(ticker, F.lit(" "), exch))


def asset_type(symbol: ColumnLike) -> Column:
    """Accounting asset type: the first two characters of the symbol, as stored."""
    return F.substring(_col(symbol), 1, 2)


def exposure_side(asset: ColumnLike, side: ColumnLike) -> Column:
    """Economic exposure of a position: 'long', 'short' or null.

    Puts and other options held long count short; calls held short count
    long. This is the firm's own convention and differs from the usual delta
    sign (a short call counts long, a short put short); it is kept on purpose.
    """
    t, s = norm(asset), norm(side)
    return (
        F.when(t.isin("PT", "PO", "OP") & (s == "L"), F.lit("short"))
        .when(t.isin("CL", "CO") & (s == "S"), F.lit("long"))
        .when(s == "L", F.lit("long"))
        .when(s == "S", F.lit("short"))
    )


def option_root(symbol: ColumnLike) -> Column:
    """Underlying root of an option symbol: characters 5 to 10, right-trimmed."""
    return F.rtrim(F.substring(_col(symbol), 5, 6))


def crosswalk_root(crosswalk_symbol: ColumnLike) -> Column:
    """Crosswalk symbol with every literal '.%' removed."""
    return F.replace(_col(crosswalk_symbol), F.lit(".%"), F.lit(""))


def holding_key(mapped: ColumnLike, symbol: ColumnLike) -> Column:
    """Reconciliation key: upper-cased mapped ticker, else the raw symbol."""
    return F.coalesce(F.upper(F.nullif(_col(mapped), F.lit(""))), _col(symbol))


def normalize_name(name: ColumnLike) -> Column:
    """Name for comparison: dots and commas removed, upper-cased, not trimmed; null reads as ''."""
    return F.upper(F.translate(F.coalesce(_col(name), F.lit("")), ".,", ""))


# Suffixes the research system appends to classification entity names.
CLASS_SUFFIX_PATTERN = r" - (Industry|Sector|Sub-Industry)$"


def strip_class_suffix(name: ColumnLike) -> Column:
    """Class name without a final ' - Industry', ' - Sector' or ' - Sub-Industry'."""
    return F.regexp_replace(_col(name), CLASS_SUFFIX_PATTERN, "")


def clean_class_value(value: ColumnLike, junk: str | None = None) -> Column:
    """Master classification name: ``junk`` becomes null, then commas are removed."""
    c = _col(value)
    if junk is not None:
        c = F.when(c == junk, F.lit(None).cast("string")).otherwise(c)
    return F.replace(c, F.lit(","), F.lit(""))


def best_identifier(isin: ColumnLike, cusip: ColumnLike, sedol: ColumnLike, ticker: ColumnLike) -> Column:
    """First present identifier as struct(id_type, id_value): ISIN, CUSIP, SEDOL, then ticker.

    An empty string counts as present. Null when all four are null.
    """
    isin, cusip, sedol, ticker = map(_col, (isin, cusip, sedol, ticker))

    def pick(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("id_type"), value.alias("id_value"))

    return (
        F.when(isin.isNotNull(), pick("isin", isin))
        .when(cusip.isNotNull(), pick("cusip", cusip))
        .when(sedol.isNotNull(), pick("sedol", sedol))
        .when(ticker.isNotNull(), pick("ticker", ticker))
    )


def fallback(a: ColumnLike, b: ColumnLike) -> Column:
    """Two-argument ISNULL."""
    return F.coalesce(_col(a), _col(b))


def usd_price(price: ColumnLike, currency: ColumnLike) -> tuple[Column, Column]:
    """(fx_rate, px_last_usd) under the front-sheet rule, both decimal(19,6).

    The rate is 1 for USD and 0 for anything else, null included; no exchange
    rate table is read, so every non-USD price becomes 0.
    """
    dec = DecimalType(19, 6)
    rate = F.when(norm(currency) == "USD", F.lit(1)).otherwise(F.lit(0)).cast(dec)
    usd = F.when(rate > 0, (rate * _col(price)).cast(dec)).otherwise(F.lit(0).cast(dec))
    return rate, usd


def round_metrics(df, scales: dict[str, int], precision: int = 20):
    """Round each named decimal column half away from zero to its scale."""
    return df.withColumns({c: F.col(c).cast(DecimalType(precision, s)) for c, s in scales.items()})


def _blank(c: ColumnLike) -> Column:
    """Text that prints a null as ''."""
    return F.coalesce(_col(c), F.lit(""))


def _grouped(value: Column, decimals: int) -> Column:
    """Comma-grouped text of a value already rounded to ``decimals`` places."""
    return F.format_number(value, decimals)


def format_price(currency: ColumnLike, price: ColumnLike) -> Column:
    """'USD 1,234.50': rounded to four places as money, then to two; null if either input is."""
    money = _col(price).cast(DecimalType(19, 4)).cast(DecimalType(19, 2))
    return F.concat(_col(currency), F.lit(" "), _grouped(money, 2))


def format_whole(value: ColumnLike, millions: bool = False) -> Column:
    """Comma-grouped whole number; with ``millions`` the value is shown in millions.

    Market cap goes to two decimals first, then is rounded to the nearest
    million before dividing, so the shown figure is the rounded one.
    """
    c = _col(value)
    if millions:
        c = F.round(c.cast(DecimalType(38, 2)), -6) / F.lit(1000000)
    return _grouped(F.round(c, 0).cast(DecimalType(38, 0)), 0)


def parse_date(text: ColumnLike, formats=("yyyy-MM-dd", "MM/dd/yyyy")) -> Column:
    """Date from text in the first matching format, else null."""
    c = _col(text)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def delimited_line(columns: list, sep: str = "|") -> Column:
    """Fields joined by ``sep`` with no quoting; a null field prints as ''."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in columns])


def format_date(date: ColumnLike, fmt: str) -> Column:
    """Date rendered with a Spark datetime pattern such as 'MM/dd/yyyy' or 'yyyyMMdd'."""
    return F.date_format(_col(date), fmt)


# Labels of the nine body lines of a proxy-vote research note, in order.
PROXY_NOTE_LABELS = (
    "Company Name",
    "Ticker",
    "Meeting ID",
    "Voting Policy ID",
    "Voting Policy Description",
    "Meeting Date",
    "SEDOL",
    "CUSIP",
    "ISIN",
)


def render_proxy_note(ticker: ColumnLike, file_code: ColumnLike, values: list[ColumnLike]) -> tuple[Column, Column]:
    """(subject, body) of a proxy-vote note; nulls print as ''.

    ``values`` are the nine body values in :data:`PROXY_NOTE_LABELS` order.
    """
    subject = F.concat(_blank(ticker), F.lit(" Proxy Vote ("), _blank(file_code), F.lit(")"))
    parts = []
    for label, value in zip(PROXY_NOTE_LABELS, values):
        parts += [F.lit(f"{label}: "), _blank(value), F.lit("\n")]
    return subject, F.concat(*parts)


def report_file_names(meeting_id: ColumnLike, policy_id: ColumnLike, ticker: ColumnLike,
                      file_code: ColumnLike, index_date: ColumnLike) -> tuple[Column, Column]:
    """(source_file, target_file) of a proxy report.

    Source is '<meeting>_<policy>.pdf'; target is
    '<ticker>_<code>_<yyyyMMdd>.pdf' with '/' and '*' changed to '_'.
    """
    source = F.concat(_col(meeting_id), F.lit("_"), _col(policy_id), F.lit(".pdf"))
    target = F.concat(_blank(ticker), F.lit("_"), _blank(file_code), F.lit("_"),
                      F.date_format(_col(index_date), "yyyyMMdd"), F.lit(".pdf"))
    return source, F.translate(target, "/*", "__")
