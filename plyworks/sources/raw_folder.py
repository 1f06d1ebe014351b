"""Landing zone for raw PGN files: resolves corpus source paths and writes archived objects."""

from dataclasses import dataclass
from functools import partial
from urllib.parse import quote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.runtime.folders import make_dirs, qualify_path
from plyworks.runtime.stores import ArrowFileSystems
from plyworks.sources.file_io import COMPRESSED_SUFFIX, write_files

MONTHLY = "monthly"
UPLOAD = "upload"
SOURCE_TYPES = (MONTHLY, UPLOAD)


@dataclass(frozen=True)
class CorpusSource:
    """Source type and location of a corpus.

    ``keys`` are file or directory paths relative to the raw directory. A monthly dump may specify ``month``
    instead, which resolves to ``dumps/<month>``.
    """

    source_type: str
    keys: tuple[str, ...] = ()
    month: str | None = None

    def __post_init__(self) -> None:
        if self.source_type not in SOURCE_TYPES:
            raise ValueError(
                f"unknown source type {self.source_type!r}; expected one of {SOURCE_TYPES}"
            )
        if not self.keys and not (self.source_type == MONTHLY and self.month):
            raise ValueError(
                "an upload needs the keys of its files, and a monthly dump its month or keys"
            )

    def locations(self, raw_dir: str) -> list[str]:
        return [f"{raw_dir}/{key}" for key in self.keys or [f"dumps/{self.month}"]]


def corpus_key(corpus_id: str) -> str:
    """Return the subdirectory of the raw directory where ``land_files`` writes a corpus's files."""
    return "corpus-" + quote_plus(corpus_id, safe="*").replace("~", "%7E")


def land_files(pgn_files: DataFrame, raw_dir: str) -> None:
    """Write archived payloads from the executors to ``corpus-<corpus_id>/<file_id>.pgn[.zst]``.

    Files are named by ID because object keys are user-supplied and may not be unique or path-safe.
    """
    spark = pgn_files.sparkSession
    make_dirs(spark, raw_dir)
    suffix = (
        f"if(endswith(object_key, '{COMPRESSED_SUFFIX}'), '{COMPRESSED_SUFFIX}', '')"
    )
    relative_path = F.expr(
        f"concat('/corpus-', url_encode(corpus_id), '/', string(file_id), '.pgn', {suffix})"
    )
    files = pgn_files.select(
        F.concat(F.lit(qualify_path(spark, raw_dir)), relative_path).alias("path"),
        "payload",
    )
    files.mapInArrow(
        partial(write_files, ArrowFileSystems.of(spark)), "path string"
    ).write.format("noop").mode("append").save()


def parse_landed_file_ids(path: Column | str) -> dict[str, Column]:
    """Extract ``corpus_id`` and ``file_id`` from a landed file's path. Non-numeric names fall back to a path hash."""
    numeric_id = F.regexp_extract(path, r"/(-?\d+)\.pgn[^/]*\z", 1).try_cast("long")
    return {
        "corpus_id": F.try_url_decode(
            F.regexp_extract(path, r"\A.*/corpus-([^/]*)/", 1)
        ),
        "file_id": F.coalesce(numeric_id, F.xxhash64(path)),
    }
