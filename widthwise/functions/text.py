"""Column functions that turn values into fixed-width text fields.

Every function returns a Spark ``Column`` built from built-in expressions, so
encoding stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one field type that pads with zeros; any other type string pads with spaces.
ZERO_PAD_TYPE = "num"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_text(c: Column | str) -> Column:
    """Render a value of any type as the text a field carries.

    This is Spark's own cast to string: integers as digits, decimals with their
    scale (``0.50``), doubles in shortest round-trip form (``250.0``,
    ``1.23456789E7``), timestamps as ``yyyy-MM-dd HH:mm:ss`` with a trimmed
    fraction. NULL stays NULL.
    """
    return _col(c).cast("string")


def zero_pad(c: Column | str, width: int) -> Column:
    """Right-align text in ``width`` code points with leading zeros.

    Longer text keeps its leftmost characters; zeros go before a minus sign
    (``-12.50`` at 12 becomes ``000000-12.50``); a width of 0 or less gives
    an empty field; NULL stays NULL.
    """
    return F.lpad(_col(c), int(width), "0")


def space_pad(c: Column | str, width: int) -> Column:
    """Left-align text in ``width`` code points with trailing spaces.

    Longer text keeps its leftmost characters; a width of 0 or less gives an
    empty field; NULL stays NULL.
    """
    return F.rpad(_col(c), int(width), " ")


def pad_field(c: Column | str, width: int, field_type: str | None) -> Column:
    """Pad the text of a column the way a layout field of ``field_type`` asks.

    Only the exact type string ``num`` zero-pads. ``NUM``, ``" num"`` or a
    missing type all space-pad.
    """
    text = to_text(c)
    if field_type == ZERO_PAD_TYPE:
        return zero_pad(text, width)
    return space_pad(text, width)


def join_fields(*fields: Column) -> Column:
    """Join padded fields with no delimiter, skipping NULL fields.

    A NULL field vanishes, so later fields shift left; a row whose fields are
    all NULL gives an empty string, never NULL.
    """
    if not fields:
        return F.lit("")
    return F.concat_ws("", *fields)
