"""Column expressions for raw log lines: charset decoding, field splitting, trimming, times.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8859-15 differs from ISO-8859-1 in eight code points: the bytes
# A4 A6 A8 B4 B8 BC BD BE stand for these characters, in the same order.
LATIN1_CHARS = "¤¦¨´¸¼½¾"
LATIN9_CHARS = "€ŠšŽžŒœŸ"

# Characters stripped from both ends of fields 2 to 6: space, tab, LF, CR, NUL, VT.
FIELD_TRIM_CHARS = " \t\n\r\x00\x0b"

# One field of a tab-separated line, with the tab before it: either a quoted
# field (doubled quotes inside, may hold tabs) ending at a tab or the line end,
# or any run of characters other than tab.  The line is matched with one tab
# put in front, so every field, the first included, starts at a consumed tab.
# Possessive repetition keeps the stack flat for quoted fields of any length.
_FIELD_PATTERN = r'\t("[^"]*+(?:""[^"]*+)*+"(?=\t|\r?\z)|[^\t]*)'
_QUOTED_PATTERN = r'^"[^"]*+(?:""[^"]*+)*+"\z'

# Record time: day/month/year hour:minute:second; day, month and hour may have one digit.
# \z, unlike $, does not accept a line terminator (CR or byte 85) after the seconds.
_TIME_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})\z"


def latin9_decode(raw) -> Column:
    """Decode ISO-8859-15 bytes to text, one character per byte."""
    col = F.col(raw) if isinstance(raw, str) else raw
    return F.translate(F.decode(col, "ISO-8859-1"), LATIN1_CHARS, LATIN9_CHARS)


def split_fields(text) -> Column:
    """Split a line at tabs into an array of fields, honouring double-quoted fields.

    A quoted field loses its enclosing quotes and each doubled quote inside
    becomes one quote.  A blank line gives one empty field.
    """
    col = F.col(text) if isinstance(text, str) else text
    raw = F.regexp_extract_all(F.concat(F.lit("\t"), col), F.lit(_FIELD_PATTERN), 1)
    quoted = F.transform(raw, lambda f: F.when(
        f.rlike(_QUOTED_PATTERN),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    # Lines without any double quote (nearly all) split on the tab character directly.
    return F.when(F.instr(col, '"') == 0, F.split(col, "\t", -1)).otherwise(quoted)


def trim_field(col) -> Column:
    """Strip space, tab, LF, CR, NUL and VT from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(FIELD_TRIM_CHARS))


def parse_record_time(text) -> Column:
    """Parse ``d/m/yyyy H:MM:SS`` into TIMESTAMP_NTZ; null unless it names a real date and time."""
    col = F.col(text) if isinstance(text, str) else text
    part = F.split(col, "[/ :]", -1)
    day, month, year, hour, minute, second = [F.get(part, F.lit(i)).try_cast("int") for i in range(6)]
    valid = col.rlike(_TIME_PATTERN) & (hour <= 23) & (minute <= 59) & (second <= 59)
    stamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when(valid, stamp)
