"""Post IDs: parsing ID text and dating posts from their time-ordered IDs.

Post IDs carry their creation time: the bits above the lowest 22 hold the
milliseconds since a fixed epoch. The day of a post is therefore computed from
the ID alone, with no join against the fetched posts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Milliseconds between 1970-01-01 00:00 UTC and the epoch of time-ordered post IDs.
ID_EPOCH_MS = 1288834974657
# Number of low-order ID bits below the timestamp.
ID_TIMESTAMP_SHIFT = 22

# Characters trimmed from both ends of ID text: code points 0 to 32
# (space, tab, CR, LF and the other control characters).
_EDGE_CONTROLS = "".join(chr(c) for c in range(0x21))
# What is left must be a plain decimal integer with an optional sign.
_DECIMAL_INTEGER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_id(text: Column | str) -> Column:
    """ID text -> BIGINT, or null when the trimmed text is not a plain decimal
    integer inside the signed 64-bit range. Never fails the job."""
    t = F.trim(_col(text), F.lit(_EDGE_CONTROLS))
    return F.when(t.rlike(_DECIMAL_INTEGER), t.try_cast("long"))


def id_millis(post_id: Column | str) -> Column:
    """Epoch milliseconds encoded in a numeric post ID (arithmetic shift)."""
    return F.shiftright(_col(post_id), ID_TIMESTAMP_SHIFT) + F.lit(ID_EPOCH_MS)


def posted_at(post_id: Column | str) -> Column:
    """Creation instant (TIMESTAMP) of a numeric post ID."""
    return F.timestamp_millis(id_millis(post_id))


def day_of(post_id: Column | str, tz: str = "UTC") -> Column:
    """Calendar day of a numeric post ID's creation instant in time zone ``tz``.

    The result does not depend on the session or machine time zone: the UTC
    wall-clock time is built as a TIMESTAMP_NTZ and, for other zones, converted
    explicitly before the date is taken.
    """
    utc_wall = F.timestamp_add(
        "MILLISECOND", id_millis(post_id), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )
    if tz.upper() not in ("UTC", "Z", "GMT", "+00:00"):
        utc_wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    return utc_wall.cast("date")
