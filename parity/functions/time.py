"""Time literals without a time zone, independent of the session and host zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F


def ntz(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime (or its ISO text)."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")
