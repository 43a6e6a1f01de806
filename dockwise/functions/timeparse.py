"""Parsing of the exported departure time text."""

from __future__ import annotations

# A date-time prefix: 4-digit year, then month, day, hour, minute and second
# of one or two digits each, with one space between date and time.
WALLCLOCK_PREFIX = r"^(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})"


def wallclock_sql(text: str) -> str:
    """SQL text that reads ``text`` as a zone-less timestamp; null when unreadable.

    Anything after the prefix (``.000``, a zone) is ignored, an ISO ``T``
    form or junk gives null, and so does a prefix that names no real date or
    time (``2019-02-30``, hour 24): ``try_cast`` returns null instead of
    raising.
    """
    return f"try_cast(regexp_extract({text}, r'{WALLCLOCK_PREFIX}', 1) AS TIMESTAMP_NTZ)"
