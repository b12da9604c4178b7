"""Column expressions shared by the marts and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.sources.schemas import TOTAL


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Cast a money amount or sum to decimal(38,2)."""
    return col(c).cast(TOTAL)


def blank_to_null(c: str | Column) -> Column:
    """Empty text becomes NULL."""
    return F.nullif(col(c), F.lit(""))


def outer_trimmed(c: str | Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def channel_from_name(name: str | Column) -> Column:
    """The text inside a bracket pair that ends a campaign name, else NULL.

    ``Spring Sale 2024 Laptops (email)`` gives ``email``; a trailing blank, no
    bracket or an empty pair gives NULL. ``\\z`` anchors at the true end of the
    text (``$`` would also match before a final line break).
    """
    return blank_to_null(F.regexp_extract(col(name), r"\(([^)]+)\)\z", 1))


def title_words(c: str | Column) -> Column:
    """Initial capital for each word, the rest lower case.

    A word starts after any character that is not a letter or digit, so
    ``e-mail`` gives ``E-Mail`` and ``new   YORK`` gives ``New   York``. The
    text is split after every such character and each piece is capitalised.
    """
    pieces = F.split(col(c), r"(?<=[^\p{L}\p{N}])")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def channel_label(c: str | Column) -> Column:
    """Display label of a channel: underscores to spaces, then title case."""
    return title_words(F.replace(col(c), F.lit("_"), F.lit(" ")))


def days_between(end: str | Column, start: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(col(end), col(start))


def line_revenue(qty: str | Column = "qty", net: str | Column = "net_price") -> Column:
    return col(qty) * col(net)


def line_profit(
    qty: str | Column = "qty",
    net: str | Column = "net_price",
    cogs: str | Column = "unit_cogs",
    stored: str | Column = "gross_profit",
) -> Column:
    """Stored line profit when present, else quantity times unit margin."""
    return F.coalesce(col(stored), col(qty) * (col(net) - col(cogs)))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast(T.DoubleType()), col(den).cast(T.DoubleType()))


def growth(current: str | Column, prior: str | Column) -> Column:
    """(current - prior) / prior as a double; NULL when prior is 0 or NULL."""
    cur, pri = col(current), col(prior)
    return F.when(pri != 0, ratio(cur - pri, pri))


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def zero(c: str | Column, dtype: T.DataType) -> Column:
    return F.coalesce(col(c), F.lit(0).cast(dtype))
