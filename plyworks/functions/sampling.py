"""Deterministic sampling based only on a hash of the game id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_BUCKETS = 100_000


def id_bucket(game_id: Column) -> Column:
    """Map a game id to [0, 1) using Java's ``String.hashCode``: a 32-bit, base-31 hash of UTF-16 code units."""
    code_units = F.regexp_extract_all(
        F.hex(F.encode(game_id, "UTF-16BE")), F.lit(".{4}"), 0
    )
    unsigned_hash = F.aggregate(
        code_units,
        F.lit(0).cast("long"),
        lambda acc, code_unit: (acc * 31 + F.conv(code_unit, 16, 10).cast("long"))
        % 2**32,
    )
    signed_hash = (unsigned_hash + 2**31) % 2**32 - 2**31
    return F.pmod(signed_hash, SAMPLE_BUCKETS) / SAMPLE_BUCKETS
