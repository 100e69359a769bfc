"""Lenient parsing of text extracts.

Spark runs with ANSI mode on, where a bad cast raises.  Extract values are
dirty on purpose (impossible dates, 'n/a', '12.5', padded numbers), so every
parser here returns NULL for text it does not accept instead of failing the
job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+$"
LEADING_DIGITS_PATTERN = r"^([0-9]+)"

# ASCII white space (blank, tab, line feed, vertical tab, form feed, carriage
# return), spelled out so every engine reads the class the same way.
WHITESPACE = r"[ \t\n\x0B\f\r]"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing ASCII white space (not only blanks)."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def parse_date(c: Column | str) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``, else NULL.

    '2023-02-29', '2025-13-01', '01/02/2024', '' and padded text give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_whole_number(c: Column | str) -> Column:
    """Digits with an optional leading minus, after trimming white space, as bigint.

    ' 7' gives 7 and '-2' gives -2; 'n/a', '', '3.0', '12.5' and '1e3' give NULL,
    as does a number too large for 64 bits.
    """
    t = trim_space(c)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))


def units_per_package(package_type: Column | str) -> Column:
    """Items per package from a package label.

    'single' in any letter case is 1 (no trimming); otherwise the number formed
    by the digits at the very start of the label; otherwise NULL (no leading
    digit, a leading space, or no label).
    """
    p = _col(package_type)
    digits = F.regexp_extract(p, LEADING_DIGITS_PATTERN, 1)
    return (F.when(F.lower(p) == F.lit("single"), F.lit(1))
            .otherwise(F.when(digits != "", digits.try_cast("int"))))


def fold_label(c: Column | str) -> Column:
    """Lower-case, trimmed label with inner white-space runs replaced by '-'.

    'self service', 'Self-Service' and ' self-service ' all fold to
    'self-service'; NULL stays NULL.
    """
    return F.regexp_replace(F.lower(trim_space(c)), f"{WHITESPACE}+", "-")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))
