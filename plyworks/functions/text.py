"""Text and numeric helpers shared by the PGN expressions. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trim all characters up to and including the space: tabs, line endings and other control characters.
TRIM_CHARS = "".join(map(chr, range(0x21)))

# Whitespace for regex character classes, where Java matches an explicit list several times faster than \s.
WHITESPACE_CHARS = r" \t\n\x0B\f\r"


def trimmed(text: Column | str) -> Column:
    return F.btrim(text, F.lit(TRIM_CHARS))


def replace_line_endings(text: Column | str, replacement: str) -> Column:
    """Replace every CRLF, CR and LF with ``replacement``."""
    for line_ending in ("\r\n", "\r", "\n"):
        if line_ending != replacement:
            text = F.replace(text, F.lit(line_ending), F.lit(replacement))
    return text


def decode_utf8(payload: Column) -> Column:
    """Decode UTF-8, replace invalid sequences with U+FFFD, strip the BOM and normalize line endings to LF."""
    text = F.make_valid_utf8(payload.cast("string"))
    return replace_line_endings(F.regexp_replace(text, r"\A\uFEFF", ""), "\n")


def parse_strict_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer. Unlike a cast, this rejects padding and decimals."""
    return F.when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast("int"))


def round_to_int(value: Column) -> Column:
    """Round to a 32-bit integer, with ties toward positive infinity (-12.5 gives -12); null if out of range."""
    return F.floor(value + 0.5).try_cast("int")
