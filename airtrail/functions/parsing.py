"""Text to typed values, with bad text becoming NULL instead of an error.

The session runs with ANSI mode on, where a plain ``cast`` throws on bad
input. These helpers first check the text against a pattern and then use the
``try_`` forms, so a malformed value never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time accepted for interval ends: date, 'T' or a space, HH:mm with
# optional :ss, then an optional 'Z' or +HH:mm / -HH:mm offset.
ISO_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?(Z|[+-]\d{2}:\d{2})?\z"

# A decimal or scientific number, or NaN / Inf / Infinity in any case.
NUMBER_PATTERN = (
    r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff]([Ii][Nn][Ii][Tt][Yy])?)\z"
)

_NO_SECONDS_PATTERN = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"
# Text that already has seconds and a zone (nearly all rows) skips the rewrite.
_COMPLETE_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_timestamp(c: Column | str) -> Column:
    """Parse ISO text to a timestamp; text without a zone is read as UTC.

    Offsets are converted to UTC. Text that does not match the pattern, or
    names an impossible date such as 31 February, gives NULL. After the
    pattern check the text is completed to full seconds and an explicit zone
    and handed to Spark's own timestamp cast, which is much cheaper than a
    formatter-based parse.
    """
    c = _col(c)
    with_seconds = F.regexp_replace(c, _NO_SECONDS_PATTERN, "$1:00$2")
    zoned = F.when(with_seconds.rlike(_ZONE_SUFFIX), with_seconds).otherwise(F.concat(with_seconds, F.lit("Z")))
    text = F.when(c.rlike(_COMPLETE_PATTERN), c).when(c.rlike(ISO_TIME_PATTERN), zoned)
    return text.try_cast("timestamp")


def json_document(text: Column | str) -> Column:
    """The one JSON value that ``text`` holds, as a variant; NULL if it does not parse or more follows.

    The parser stops after the first value. So the text is read as an array's
    first element, with a number behind it that only the text itself determines:
    text that ends the array early, or adds elements, puts something else there.
    """
    text = _col(text)
    after = F.xxhash64(text)
    elements = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), after.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(elements, "$[1]", "long") == after, F.try_variant_get(elements, "$[0]", "variant"))


def trimmed(c: Column | str) -> Column:
    """The text with leading and trailing white space removed."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def number_or_null(c: Column | str) -> Column:
    """Read number text as a double after trimming white space.

    ``'NaN'`` gives NaN and ``'1e3'`` gives 1000.0; any other text, empty
    text or NULL gives NULL.
    """
    t = trimmed(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
