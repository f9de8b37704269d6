"""Scalar text and number expressions."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_at(c: ColumnOrName, sep: str, index: int) -> Column:
    """Zero-based field of a delimited line.

    ``sep`` is a literal separator.  Repeated separators give empty fields and trailing
    empty fields are kept; a field past the end is NULL.
    """
    return F.get(F.split(_col(c), re.escape(sep)), index)


def url_resource(url: ColumnOrName) -> Column:
    """The resource of a URL: its text before the first ``?``, then after the last ``/``.

    A ``/`` inside the query string therefore does not matter, and a URL without a
    ``/`` is its own resource.  NULL stays NULL.
    """
    return F.substring_index(F.substring_index(_col(url), "?", 1), "/", -1)


def stem(resource: ColumnOrName) -> Column:
    """Text before the first ``.``, or the whole text when it has no dot."""
    return F.substring_index(_col(resource), ".", 1)


def prefix(c: ColumnOrName, n: int = 1) -> Column:
    """The first ``n`` characters, exactly as stored (case and spaces kept)."""
    return F.substring(_col(c), 1, n)


def concat_text(*parts: ColumnOrName) -> Column:
    """Concatenate columns; NULL when any part is NULL.  Use ``F.lit`` for literal text."""
    return F.concat(*[_col(p) for p in parts])


def unwrap(c: ColumnOrName, n: int = 1, trim: bool = False) -> Column:
    """Drop ``n`` enclosing characters from each end, optionally after trimming spaces."""
    x = F.trim(_col(c)) if trim else _col(c)
    return x.substr(F.lit(n + 1), F.length(x) - 2 * n)


def to_number(c: ColumnOrName, dtype: str, errors: str = "null") -> Column:
    """Text to a number.

    ``errors='null'`` gives NULL for empty or unparsable text; ``errors='raise'`` fails
    the job with a message naming the bad value.
    """
    x = _col(c)
    parsed = x.try_cast(dtype)
    if errors == "null":
        return parsed
    if errors != "raise":
        raise ValueError("errors must be 'null' or 'raise'")
    return F.when(x.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot read as {dtype}: "), x)).cast(dtype)
    )


def real_date(c: ColumnOrName) -> Column:
    """The date of a text written ``YYYY-MM-DD``; NULL for any other text and for days that don't exist."""
    x = _col(c)
    return F.when(x.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(x, "yyyy-MM-dd"))


def fill_null(c: ColumnOrName, default) -> Column:
    """``nvl``: the value, or ``default`` when it is NULL."""
    return F.coalesce(_col(c), F.lit(default))


def percent(num: ColumnOrName, den: ColumnOrName, scale: int = 2) -> Column:
    """``round(100 * num / den, scale)`` in doubles, halves rounded up; NULL when ``den`` is 0 or NULL."""
    ratio = F.try_divide(F.lit(100.0) * _col(num).cast("double"), _col(den).cast("double"))
    return F.round(ratio, scale)


def relabel(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """``CASE WHEN``: replace the listed values and pass every other value through."""
    x = _col(c)
    out = None
    for key, value in mapping.items():
        out = F.when(x == F.lit(key), F.lit(value)) if out is None else out.when(x == F.lit(key), F.lit(value))
    return x if out is None else out.otherwise(x)
