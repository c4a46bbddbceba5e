"""Tolerant parsers for the text the feeds carry: row versions, ISO dates and numbers.

Every parser returns NULL for text it does not accept and never raises, so the pipeline
works with ANSI mode on. Results do not depend on the session time zone: timestamps are
parsed with an explicit UTC offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted version forms, in the order they are tried: a guarding regex and where year,
# month and day start, or None for ISO text with a time. Only text of exactly that shape is read (no exceptions on the hot
# path, no lenient partial matches). Slashes with the year last are day first; dashes with the year
# last are month first.
VERSION_FORMS: tuple[tuple[str, tuple[int, int, int] | None], ...] = (
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z", None),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z", None),
    (r"^\d{4}-\d{2}-\d{2}\z", (1, 6, 9)),
    (r"^\d{2}/\d{2}/\d{4}\z", (7, 4, 1)),
    (r"^\d{2}-\d{2}-\d{4}\z", (7, 1, 4)),
    (r"^\d{4}/\d{2}/\d{2}\z", (1, 6, 9)),
)

ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"

# Optional surrounding white space, optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
DECIMAL_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

_INF = float("inf")


def parse_version(text: Column) -> Column:
    """Row version: the first accepted form that parses, as a UTC timestamp, else NULL.

    Impossible dates (31/02/2026), words, blanks, surrounding spaces and NULL give NULL. The text
    is brought into ISO form first, which a cast reads many times faster than a pattern.
    """
    iso = None
    for regex, places in VERSION_FORMS:
        if places is None:
            written = F.concat(text, F.lit("Z"))
        else:
            year, month, day = (F.substring(text, at, n) for at, n in zip(places, (4, 2, 2)))
            written = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit("T00:00:00Z"))
        iso = F.when(text.rlike(regex), written) if iso is None else iso.when(text.rlike(regex), written)
    # The Z pins the instant to UTC whatever spark.sql.session.timeZone says. Spark reads it faster
    # than the offset +00:00.
    return iso.try_cast("timestamp")


def parse_iso_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` date, else NULL (impossible dates give NULL)."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def date_start_utc(d: Column) -> Column:
    """Midnight UTC at the start of date ``d``, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400)


def parse_finite_number(text: Column) -> Column:
    """A finite decimal number (exponent form and surrounding white space allowed) as a
    double, else NULL. NaN, Infinity, overflow, thousands separators and currency signs
    are rejected.
    """
    num = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_NUMBER) & (F.abs(num) < _INF), num)


def try_double(text: Column) -> Column:
    """The number in ``text``, else NULL: white space trimmed; NaN and Infinity are read.

    A type letter after the digits (``4.5d``), which a plain cast accepts, is no number.
    """
    return F.when(~text.rlike(r"[0-9.][dDfF]\s*\z"), text.try_cast("double"))
