"""Wide daily price tables (one column per instrument) to long rows."""

from __future__ import annotations

import ast
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _long(wide: DataFrame, tickers: dict[str, str], date_col: str) -> DataFrame:
    """One (ticker, trade_date, adj_close) row per non-null cell of the columns that ``tickers`` names.

    A row's cells become one array that is then taken apart, and the array and
    its tickers are one expression each: a table of thousands of instruments
    needs no projection, and no call to Spark, for each of them.
    """
    cells = F.expr(f"array({', '.join(f'cast(`{c}` as double)' for c in tickers)})")
    names = F.from_json(F.lit(json.dumps(list(tickers.values()))), "array<string>")
    long = wide.select(F.col(date_col).alias("trade_date"), F.posexplode(cells).alias("place", "adj_close"))
    return long.where(F.col("adj_close").isNotNull()).select(
        F.get(names, F.col("place")).alias("ticker"), "trade_date", "adj_close"
    )


def unpivot_prices(wide: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """One (ticker, trade_date, adj_close) row per non-null price cell.

    Every column other than the date is an instrument, named by its ticker;
    names may contain dots, so they are quoted. Column order does not matter.
    """
    tickers = [c for c in wide.columns if c != date_col]
    if not tickers:
        return wide.sparkSession.createDataFrame([], "ticker string, trade_date date, adj_close double")
    return _long(wide, {c: c for c in tickers}, date_col)


def _header(name: str) -> tuple[str, str | None]:
    """Field and ticker of a column; two-level headers are stored as text like ``('Close', 'ABC')``."""
    if name.startswith("("):
        field, ticker = ast.literal_eval(name)
        return field, ticker or None
    return name, None


def adjusted_closes(
    wide: DataFrame, ticker: str | None = None, date_col: str = "trade_date", field: str = "Adj Close"
) -> DataFrame:
    """One (ticker, trade_date, adj_close) row per non-null cell of ``field`` in a delivery of several fields.

    Columns are headed by field and ticker, or by field alone when the delivery
    holds one instrument, which ``ticker`` then names. Other fields never stand
    in for ``field``: a delivery without it raises ValueError.
    """
    headers = {c: _header(c) for c in wide.columns if c != date_col}
    chosen = {c: named or ticker for c, (found, named) in headers.items() if found == field}
    if not chosen:
        raise ValueError(f"the delivery has no {field!r} field")
    if None in chosen.values():
        raise ValueError("a delivery headed by field only needs its ticker")
    return _long(wide, chosen, date_col)
