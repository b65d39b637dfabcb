"""Text, key and code expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.time import SECOND_TEXT


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    """Upper-case and strip outer spaces (tabs and carriage returns stay).

    Upper-casing maps one character to one character: the sharp s, whose
    full mapping would be two letters, becomes the capital sharp s, so a name
    and its upper-case spelling normalise to the same text.
    """
    return F.upper(F.translate(F.trim(_col(c)), "\u00df", "\u1e9e"))


def truncate_utf8(c, max_bytes: int = 256) -> Column:
    """Cut text to its longest whole-character prefix of at most ``max_bytes`` UTF-8 bytes.

    A UTF-8 character is one to four bytes long, so the longest valid byte
    prefix is among the cuts at ``max_bytes`` down to ``max_bytes - 3``.
    Shorter values and NULL pass through unchanged.
    """
    c = _col(c)
    raw = F.encode(c, "UTF-8")
    cuts = [F.try_validate_utf8(F.substring(raw, 1, max_bytes - i).cast("string"))
            for i in range(4)]
    return F.when(F.octet_length(c) <= max_bytes, c).otherwise(F.coalesce(*cuts))


def hash_key(session, start_ts) -> Column:
    """Lower-case hex MD5 of the session id text followed by the start second.

    ``concat`` yields NULL when either part is NULL, so a missing part gives a
    missing key instead of a key that silently collides.
    """
    return F.md5(F.concat(_col(session).cast("string"),
                          F.date_format(_col(start_ts), SECOND_TEXT)))


def decode_codes(c, labels: dict, default=None) -> Column:
    """Map codes to labels; unknown codes get ``default`` (NULL codes stay NULL)."""
    c = _col(c)
    expr = None
    for code, label in labels.items():
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    fallback = F.lit(default).cast("string")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(fallback))


def phone_prefix(c) -> Column:
    """Dialling code of a number.

    Fixed line ``(0…)…``: the text between the opening bracket and the first
    closing one.  Mobile (starts with 7, 8 or 9): its first four characters.
    Telemarketer (starts with ``140``): ``140``.  Anything else: NULL.
    """
    c = _col(c)
    return (F.when(c.startswith("("), F.substring_index(F.substring(c, 2, 1 << 30), ")", 1))
            .when(F.substring(c, 1, 1).isin("7", "8", "9"), F.substring(c, 1, 4))
            .when(c.startswith("140"), F.lit("140")))
