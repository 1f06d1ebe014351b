"""The ingestion job: parse raw PGN into each corpus's games and plies partitions.

A run overwrites all stored data for its corpora and leaves other corpora untouched. A failure while reading,
parsing or writing changes nothing; a run that was interrupted during the final commit must be retried.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plyworks.operators.filters import CorpusFilter, matches_filters
from plyworks.operators.parsing import explode_plies, parse_games
from plyworks.runtime.folders import qualify_path
from plyworks.runtime.session import create_local_df
from plyworks.runtime.workspace import persisted, scratch_folder
from plyworks.schemas import BOOLEAN, DATED_GAMES, DOUBLE, STRING, schema
from plyworks.sinks.corpus_store import CorpusStore
from plyworks.sinks.corpus_table import collect_corpus_ids
from plyworks.sources import pgn_files
from plyworks.sources.raw_folder import CorpusSource, corpus_key

logger = logging.getLogger(__name__)

_FILTERS_SCHEMA = schema(
    rating_band=STRING,
    time_control=STRING,
    date_from=STRING,
    date_to=STRING,
    sample_rate=DOUBLE,
)
_SETTINGS_SCHEMA = schema(
    location=STRING, corpus_id=STRING, limits=_FILTERS_SCHEMA, replay=BOOLEAN
)


@dataclass(frozen=True)
class IngestRequest:
    """One corpus to ingest. ``replay`` populates ``uci`` and ``fen_before``, which the position metrics need."""

    corpus_id: str
    source: CorpusSource
    keep: CorpusFilter = CorpusFilter()
    replay: bool = False

    def __post_init__(self) -> None:
        if self.corpus_id is None:
            raise ValueError("an ingestion needs a corpus")


def ingest(
    requests: Sequence[IngestRequest], raw_folder: str, store: CorpusStore
) -> int:
    """Ingest any number of corpora in one pass, and return the number of files that could not be decompressed.

    Those files are listed in the store's ``broken_files``. A source shared by several corpora, such as slices of
    one dump, is staged only once. Raw files are never modified, and the decompressed copy is always removed.
    """
    spark = store.spark
    corpus_ids = [request.corpus_id for request in requests]
    if len(set(corpus_ids)) < len(corpus_ids):
        raise ValueError("a corpus can be ingested only once per run")
    settings = [
        setting
        for request in requests
        for setting in _settings(spark, request, raw_folder)
    ]
    filter_names = sorted({name for setting in settings for name in setting["limits"]})
    replay = F.col("replay") if any(request.replay for request in requests) else False
    files = pgn_files.list_files(
        spark, _drop_nested_paths(setting["location"] for setting in settings)
    )

    with scratch_folder(spark, "decompressed") as staging_folder:
        blocks = _with_corpus_settings(
            pgn_files.stage_blocks(files, staging_folder),
            create_local_df(spark, settings, _SETTINGS_SCHEMA),
        )
        games = parse_games(pgn_files.split_into_games(blocks)).filter(
            matches_filters(F.col("limits"), filter_names)
        )
        _write_parsed_tables(games, replay, store, corpus_ids)
        return _report_broken_files(pgn_files.broken_files(blocks), store, corpus_ids)


def ingest_texts(
    texts: DataFrame,
    store: CorpusStore,
    corpus_filter: CorpusFilter = CorpusFilter(),
    replay: bool = False,
) -> None:
    """Ingest a DataFrame of ``corpus_id`` and ``pgn``, overwriting every corpus that occurs in it."""
    _write_parsed_tables(
        parse_games(texts).filter(corpus_filter.condition()),
        replay,
        store,
        collect_corpus_ids(texts),
    )


def build_ingest_requests(
    corpora: DataFrame, use_dates: bool = True
) -> list[IngestRequest]:
    """Build one request per row of a corpora table, using the corpus's landing folder as its source."""

    def build_request(corpus: Row) -> IngestRequest:
        date_range = (corpus.date_from, corpus.date_to) if use_dates else (None, None)
        corpus_filter = CorpusFilter(
            corpus.rating_band, corpus.time_control, *date_range, corpus.sample_rate
        )
        source = CorpusSource(
            corpus.source_type, (corpus_key(corpus.corpus_id),), corpus.dump_month
        )
        return IngestRequest(
            corpus.corpus_id, source, corpus_filter, bool(corpus.replay)
        )

    return [build_request(corpus) for corpus in corpora.collect()]


def _settings(
    spark: SparkSession, request: IngestRequest, raw_folder: str
) -> list[dict]:
    """Expand a request into one settings row per source location."""
    common_fields = {
        "corpus_id": request.corpus_id,
        "limits": request.keep.limits(),
        "replay": request.replay,
    }
    locations = _drop_nested_paths(
        qualify_path(spark, path) for path in request.source.locations(raw_folder)
    )
    return [common_fields | {"location": location} for location in locations]


def _drop_nested_paths(paths: Iterable[str]) -> list[str]:
    """Drop duplicate paths and those nested under another, so that no file is read twice."""
    unique_paths = set(paths)
    return sorted(
        path
        for path in unique_paths
        if not any(path.startswith(f"{parent}/") for parent in unique_paths)
    )


def _with_corpus_settings(blocks: DataFrame, settings: DataFrame) -> DataFrame:
    """Join each block to the settings of every corpus whose source is the block's file or an ancestor folder."""
    ancestors_expr = "explode(transform(split(path, '/'), (name, index) -> substring_index(path, '/', index + 1)))"
    return blocks.withColumn("location", F.expr(ancestors_expr)).join(
        F.broadcast(settings), "location"
    )


def _write_parsed_tables(
    games: DataFrame,
    replay: Column | bool,
    store: CorpusStore,
    corpus_ids: Sequence[str],
) -> None:
    """Write games and plies from a single parse. Filters are already applied, so excluded games aren't replayed."""
    with persisted(
        games.select(*DATED_GAMES.names, "line", "sans", F.lit(replay).alias("replay"))
    ) as parsed_df:
        store.write(parsed_df, explode_plies(parsed_df, replay), corpus_ids)


def _report_broken_files(
    broken_files: DataFrame, store: CorpusStore, corpus_ids: Sequence[str]
) -> int:
    store.broken_files.overwrite(
        broken_files.select(store.broken_files.schema.names), corpus_ids
    )
    if count := broken_files.select("path").distinct().count():
        logger.warning(
            "%d files could not be decompressed; they are listed in %s",
            count,
            store.broken_files.folder,
        )
    return count
