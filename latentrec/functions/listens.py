"""Parsing rules for raw play-log rows.

A play-log row has six nullable strings: userid, timestamp, artid, artname,
traid and traname. A row is usable when every field is present, the track name
is not one of the placeholder names, and the listener string carries a signed
base-10 integer after its five-character prefix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAY_LOG_FIELDS = ["userid", "timestamp", "artid", "artname", "traid", "traname"]

# Track names that mark an unknown track; matched exactly (case and spaces count).
PLACEHOLDER_TRACK_NAMES = ["[Untitled]", "Untitled"]

# The listener prefix that is cut off before the number, e.g. "user_".
LISTENER_PREFIX_LENGTH = 5

LABEL_SEPARATOR = " - "

_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def listener_number_text(userid) -> Column:
    """The listener string without its first five characters."""
    c = F.col(userid) if isinstance(userid, str) else userid
    return F.substring(c, LISTENER_PREFIX_LENGTH + 1, 1 << 30)


def parse_listener_id(userid="userid") -> Column:
    """64-bit listener id, or null when the text is not a base-10 integer.

    Only an optional sign and ASCII digits are accepted (no spaces, decimals
    or exponents); numbers that overflow 64 bits are null.
    """
    text = listener_number_text(userid)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def track_label(traname="traname", artname="artname") -> Column:
    """Item identity of a play: ``track name - artist name``, text untouched."""
    return F.concat(F.col(traname), F.lit(LABEL_SEPARATOR), F.col(artname))


def rejection_reason() -> Column:
    """Why a play-log row is unusable, or null when it is clean.

    Reasons, checked in this order: ``missing_field``, ``placeholder_track``,
    ``bad_listener``.
    """
    missing = None
    for name in PLAY_LOG_FIELDS:
        cond = F.col(name).isNull()
        missing = cond if missing is None else (missing | cond)
    return (
        F.when(missing, F.lit("missing_field"))
        .when(F.col("traname").isin(*PLACEHOLDER_TRACK_NAMES), F.lit("placeholder_track"))
        .when(parse_listener_id("userid").isNull(), F.lit("bad_listener"))
    )
