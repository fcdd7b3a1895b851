"""Column functions that read the raw text of load batches.

Batch files carry every value as text. These expressions decide, value by
value, what the text denotes under the account table's declared types, using
only built-in Spark functions (regular expressions and ``try_cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A key is an optional sign followed by ASCII digits only.
KEY_PATTERN = r"^[+-]?[0-9]+\z"
# A balance is an optional sign, digits with at most one point, and at least one digit.
BALANCE_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# Largest magnitude a DECIMAL(12,2) balance may hold is below 10^10.
BALANCE_TYPE = "decimal(12,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove surrounding spaces and tabs."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+\z", "")


def parse_key(c: Column | str) -> Column:
    """The 32-bit account key a text denotes, as bigint, or NULL.

    Surrounding spaces and tabs are ignored, as are leading zeros and a plus
    sign. Points, exponents, hex, full-width digits, empty text and values
    outside the signed 32-bit range give NULL.
    """
    t = strip_blanks(c)
    return F.when(t.rlike(KEY_PATTERN), t.try_cast("int").cast("bigint"))


def parse_balance(c: Column | str) -> Column:
    """The DECIMAL(12,2) value a balance text denotes, or NULL.

    Surrounding spaces are ignored. The value is rounded half away from zero
    to two decimals and must stay below 10^10 in magnitude. Thousands
    separators, currency signs, exponents and trailing signs give NULL.
    """
    t = F.trim(_col(c))
    # Leading zeros carry no value; dropping them keeps long zero-padded text
    # within the width of the intermediate decimal.
    digits = F.regexp_replace(t, r"^([+-]?)0+(?=[0-9])", "$1")
    # Rounding to two decimals looks at the third decimal only, so cutting the
    # text after three decimals keeps the result exact without a wide cast.
    cut = F.regexp_replace(digits, r"([.][0-9]{3})[0-9]+\z", "$1")
    value = F.round(cut.try_cast("decimal(38,3)"), 2)
    return F.when(t.rlike(BALANCE_PATTERN), value.try_cast(BALANCE_TYPE))


def split_column_list(c: Column | str) -> Column:
    """Split a comma-separated column list into trimmed upper-case names."""
    return F.transform(F.split(_col(c), ","), lambda x: F.upper(F.trim(x)))
