"""Strict parsing of the free-text time columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: YYYY-MM-DD, optionally followed by a space or an upper-case 'T'
# and HH:MM:SS with an optional fraction of 1 to 6 digits, with any white space around.
ISO_LAYOUT = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\s*$"
_EDGE_SPACE = r"^\s+|\s+$"


# Further layouts a caller can name, each parsed from trimmed text.
DAY_FIRST = "DD/MM/YYYY HH:MM"
DAY_NUMBER = "day number"


def _day_first(text: Column) -> Column:
    """A day-first date and time with every digit written."""
    iso = F.regexp_replace(text, "^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})$", "$3-$2-$1 $4:00")
    return F.when(iso != text, iso.try_cast("timestamp_ntz"))


def _day_number(text: Column) -> Column:
    """Days since 1899-12-30 as spreadsheets count them, to the nearest second, halves up."""
    seconds = F.round(text.try_cast("decimal(25,20)") * 86_400, 0).cast("long")
    since = F.make_dt_interval((seconds / 86_400).cast("int"), secs=(seconds % 86_400).cast("decimal(18,6)"))
    return F.when(text.rlike(r"^[0-9]{5}(\.[0-9]+)?$"), F.expr("TIMESTAMP_NTZ'1899-12-30 00:00:00'") + since)


FURTHER_LAYOUTS = {DAY_FIRST: _day_first, DAY_NUMBER: _day_number}


def parse_timestamp(col: Column | str, layouts: Sequence[str] = ()) -> Column:
    """Parse a raw time string into ``timestamp_ntz``, null when it is not accepted.

    Surrounding white space is ignored.  The layout is checked first, so every
    other spelling (``DD/MM/YYYY``, day serials, words) is null; ``try_cast``
    then rejects impossible dates and times such as 2024-02-30 or hour 25.  No
    time zone is applied.  ``layouts`` names further ones of ``FURTHER_LAYOUTS`` to
    accept where the text is in no ISO layout.
    """
    c = F.col(col) if isinstance(col, str) else col
    # the cast ignores white space around the text by itself
    iso = F.when(c.rlike(ISO_LAYOUT), c.try_cast("timestamp_ntz"))
    text = F.regexp_replace(c, _EDGE_SPACE, "")
    return F.coalesce(iso, *[FURTHER_LAYOUTS[name](text) for name in layouts]) if layouts else iso


_EPOCH_DAY = "DATE'1970-01-01'"


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, whatever the session time zone.

    Built from the calendar day and the time-of-day fields, which a
    ``timestamp_ntz`` holds without any zone, so wall-clock gaps are exact
    even across daylight-saving changes.
    """
    c = F.col(col) if isinstance(col, str) else col
    days = F.datediff(c.cast("date"), F.expr(_EPOCH_DAY)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), c)
    return (days * F.lit(86_400_000_000) + F.hour(c).cast("long") * F.lit(3_600_000_000)
            + F.minute(c).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long"))
