"""Text helpers: feed decoding, null spellings, ledger prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.config import NULL_TOKENS, PREFIX_LENGTH

UTF8 = "UTF-8"
CP1251 = "windows-1251"

# Bytes 0x80-0xFF read as ISO-8859-1 code points, and the same bytes read as
# Windows-1251 (the code page's table, taken from Python's codec; the one
# unassigned byte maps to U+FFFD). Spark's decode accepts only the Unicode
# and ISO charsets, so a Windows-1251 line is read byte for byte as
# ISO-8859-1 and its upper half translated.
_LATIN1_HIGH = bytes(range(0x80, 0x100)).decode("latin-1")
_CP1251_HIGH = bytes(range(0x80, 0x100)).decode("cp1251", errors="replace")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_utf8(line) -> Column:
    """True when the bytes are well-formed UTF-8."""
    return F.is_valid_utf8(_col(line).cast("string"))


def decode_line(line, encoding) -> Column:
    """Decode line bytes by a per-row encoding name and drop one trailing CR."""
    line, encoding = _col(line), _col(encoding)
    text = F.when(encoding == F.lit(UTF8), F.decode(line, "UTF-8")).otherwise(
        F.translate(F.decode(line, "ISO-8859-1"), _LATIN1_HIGH, _CP1251_HIGH)
    )
    return F.regexp_replace(text, "\r$", "")


def is_null_token(value) -> Column:
    """True for the exact spellings that the feeds use for a missing value."""
    return _col(value).isin(*NULL_TOKENS)


def null_if_token(value) -> Column:
    value = _col(value)
    return F.when(is_null_token(value), F.lit(None).cast("string")).otherwise(value)


def ledger_prefix(account_number, length: int = PREFIX_LENGTH) -> Column:
    """Ledger account of an account number: its first characters."""
    return F.substring(_col(account_number), 1, length)
