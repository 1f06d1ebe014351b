"""PGN header tags and the game attributes derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyworks.functions.arrays import deduplicate_by_key, let
from plyworks.functions.text import parse_strict_int, trimmed

# Matches a [Key "value"] line from its start; group 1 excludes trailing whitespace.
_TAG_LINE = r'(\[\w+[ \t\x0B\f]+"[^\r\n]*"\])[ \t\x0B\f]*+(?![^\r\n])'
_ANY_LINE = rf"{_TAG_LINE}|[^\r\n]+"
_KEY_PADDING = "[ \t\x0b\f"
_DATE_SEPARATORS = "./-"

UNKNOWN = "unknown"

# Placeholders that PGN writers use for unknown tag values.
PLACEHOLDERS = ["", "?"]


def has_tags(pgn: Column | str) -> Column:
    """Check whether the text contains a tag line, which qualifies it as a game."""
    return F.regexp_like(pgn, F.lit(rf"(?<![^\r\n]){_TAG_LINE}"))


def tag_map(pgn: Column | str) -> Column:
    """Parse all tag lines in the text into a map of verbatim values, keeping the last value for duplicate keys."""

    def parse_entry(line: Column) -> Column:
        raw_key = F.substring_index(line, '"', 1)
        quote_pos = F.instr(line, '"')
        value = F.substring(line, quote_pos + 1, F.length(line) - quote_pos - 2)
        return F.struct(
            F.btrim(raw_key, F.lit(_KEY_PADDING)).alias("key"), value.alias("value")
        )

    tag_lines = F.array_remove(F.regexp_extract_all(pgn, F.lit(_ANY_LINE), 1), "")
    reversed_entries = F.transform(F.reverse(tag_lines), parse_entry)
    return F.map_from_entries(
        let(
            reversed_entries,
            lambda entries: deduplicate_by_key(entries, entries["key"]),
        )
    )


def extract_game_id(tags: Column) -> Column:
    """Return the last path segment of ``Site``, falling back to ``GameId`` and then to null."""
    segment = F.substring_index(F.btrim(tags["Site"], F.lit("/")), "/", -1)
    return F.when(segment != "", segment).otherwise(tags["GameId"])


def game_id(tags: Column) -> Column:
    """Return the declared game ID, falling back to an order-independent hash of the tags."""
    pairs = F.transform(
        F.map_entries(tags), lambda tag: F.concat_ws("=", tag["key"], tag["value"])
    )
    return F.coalesce(
        extract_game_id(tags), F.md5(F.array_join(F.sort_array(pairs), "\n"))
    )


def int_tag(tags: Column, key: str) -> Column:
    """Parse an integer tag such as a rating, returning null if it is missing or invalid."""
    return parse_strict_int(trimmed(tags[key]))


def _date_tag(tags: Column) -> Column:
    return F.coalesce(tags["UTCDate"], tags["Date"])


def year_month(tags: Column) -> Column:
    """Return the year and month as written (not necessarily zero-padded), or ``unknown``."""
    date = F.rtrim(_date_tag(tags), F.lit(_DATE_SEPARATORS))
    month = F.regexp_substr(date, F.lit(r"\A[0-9]{4}[./-][0-9]*+(?![^./-])"))
    return F.coalesce(F.translate(month, _DATE_SEPARATORS, "---"), F.lit(UNKNOWN))


def game_date(tags: Column) -> Column:
    """Return the game date as a ``YYYY-MM-DD`` string, or null if it is incomplete."""
    date = F.regexp_substr(
        _date_tag(tags), F.lit(r"\A[0-9]{4}[./-][0-9]{2}[./-][0-9]{2}\z")
    )
    return F.translate(date, _DATE_SEPARATORS, "---")


def start_time(tags: Column) -> Column:
    """Parse ``UTCDate`` and ``UTCTime`` as a timestamp, regardless of the session time zone; null if invalid."""
    text = F.concat(tags["UTCDate"], F.lit("T"), tags["UTCTime"], F.lit("Z"))
    well_formed = text.rlike(
        r"\A(?!0000)\d{4}\.\d\d\.\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
    )
    return F.when(well_formed, F.translate(text, ".", "-").try_cast("timestamp"))


def has_two_players(white: Column, black: Column) -> Column:
    """Check that the two player names differ and neither is a placeholder."""
    return ~white.isin(PLACEHOLDERS) & ~black.isin(PLACEHOLDERS) & (white != black)
