"""Scalar column expressions.

They are plain ``pyspark.sql.functions`` compositions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_year(date: ColumnLike) -> Column:
    """Calendar year of a date or a time-zone-free timestamp (null stays null)."""
    return F.year(_col(date))


def sale_month(date: ColumnLike) -> Column:
    """Month number 1 to 12 of a date or a time-zone-free timestamp."""
    return F.month(_col(date))


def all_present(*cols: str) -> Column:
    """True when every named column is non-null.

    Written as ``isNotNull`` conjunctions rather than ``dropna`` so that the
    filter reaches the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    for name in cols:
        cond = cond & F.col(name).isNotNull()
    return cond


# A price is one or more ASCII digits; anything else ('N/A', '250000.00',
# '-250000', ' 250000', '£250,000') is not a price.
_PRICE_PATTERN = r"^[0-9]+\z"
# A date is YYYY-MM-DD, optionally followed by one space and HH:MM.  Both
# patterns end at \z, the very end of the text: unlike $, it does not match
# before a trailing line break.
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2})?\z"


def parse_price(text: ColumnLike) -> Column:
    """Text price to bigint; null unless all digits and within bigint range."""
    t = _col(text)
    return F.when(t.rlike(_PRICE_PATTERN), t.try_cast("bigint"))


def parse_sale_date(text: ColumnLike) -> Column:
    """Text date to a date; null unless the pattern holds and the date is real.

    ``try_to_date`` with an exact pattern rejects impossible days and months
    such as 2010-02-30 and 2010-13-01.  The time of day is dropped.
    """
    t = _col(text)
    day = F.substring(t, 1, 10)
    return F.when(t.rlike(_DATE_PATTERN), F.try_to_date(day, "yyyy-MM-dd"))


def train_flag(key: ColumnLike, seed: int = 42, fraction: float = 0.8) -> Column:
    """True when a key falls in the training share of a seeded hash split.

    The first eight hex digits of MD5('<seed>:<key>') are compared with
    floor(fraction * 2^32) in hex.  Membership depends only on the key, never on
    row order or partitioning, and equal keys always land together.
    """
    threshold = format(int(fraction * 2**32), "08x")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.substring(digest, 1, 8) < F.lit(threshold)


def split_label(key: ColumnLike, seed: int = 42, fraction: float = 0.8) -> Column:
    """'train' or 'test' by ``train_flag``."""
    return F.when(train_flag(key, seed, fraction), F.lit("train")).otherwise(F.lit("test"))


def row_key(columns: list[str]) -> F.Column:
    """A 256-bit digest of a whole row that tells apart any two different rows.

    Each column is cast to text at full precision (timestamps keep their
    microseconds) and written as 'N' for null or 'V<length>:<text>', so the
    encoding is unambiguous whatever the text holds.
    """
    parts = []
    for name in columns:
        text = F.col(name).cast("string")
        parts.append(
            F.when(text.isNull(), F.lit("N")).otherwise(
                F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)
            )
        )
    return F.unhex(F.sha2(F.concat(*parts), 256))
