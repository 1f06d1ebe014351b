"""The command line: ingest, analyse or correct corpora, follow a feed, or run a ready-made query."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from plyworks.functions.classes import RATING_BANDS, SPEEDS
from plyworks.functions.tags import UNKNOWN
from plyworks.operators.filters import CorpusFilter
from plyworks.plans.analysis import (
    ALL_METRICS,
    AnalysisJob,
    AnalysisRequest,
    select_metrics,
)
from plyworks.plans.compaction import TARGET_FILE_BYTES, compact_table
from plyworks.plans.ingestion import IngestRequest, ingest
from plyworks.plans.maintenance import backfill_replay, merge_corpora, upsert_games
from plyworks.queries.catalog import QUERIES
from plyworks.runtime.session import build_session
from plyworks.schemas import PGN_TEXTS
from plyworks.sinks.corpus_store import CorpusStore
from plyworks.sinks.metric_store import Connector, MetricStore
from plyworks.sinks.run_log import RunLog
from plyworks.sources.raw_folder import SOURCE_TYPES, CorpusSource
from plyworks.streaming import files, moves, texts

_STREAMING_JOBS = {
    "ingest-files": files.FileIngestion,
    "latest-games": texts.LatestGames,
    "opening-stats": texts.OpeningStats,
    "hourly-activity": texts.HourlyActivity,
    "player-sessions": texts.PlayerSessions,
    "blunder-alerts": moves.BlunderAlerts,
    "endgame-stats": moves.EndgameStats,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(build_session(f"plyworks-{args.command}"), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plyworks", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    _add_ingest_arguments(
        commands.add_parser(
            "ingest", help="parse raw PGN files into a corpus's games and plies"
        )
    )
    _add_analyze_arguments(
        commands.add_parser("analyze", help="compute and publish a corpus's metrics")
    )
    _add_upsert_arguments(
        commands.add_parser(
            "upsert", help="merge received texts into the parsed corpora"
        )
    )
    _add_backfill_arguments(
        commands.add_parser(
            "backfill", help="add positions to games that were stored without"
        )
    )
    _add_merge_arguments(
        commands.add_parser(
            "merge", help="combine parsed corpora into one with each game once"
        )
    )
    _add_compact_arguments(
        commands.add_parser(
            "compact", help="rewrite a table's small files into large ones"
        )
    )
    _add_stream_arguments(
        commands.add_parser(
            "stream", help="keep tables current from files that land in an inbox"
        )
    )
    _add_query_arguments(
        commands.add_parser(
            "query", help="run a ready-made query over a folder of tables"
        )
    )
    return parser


def _add_ingest_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_ingest)
    parser.add_argument("--corpus-id", required=True)
    parser.add_argument("--source-type", required=True, choices=SOURCE_TYPES)
    parser.add_argument(
        "--month",
        help="YYYY-MM of a monthly dump, which lies in dumps/<month> of the raw folder",
    )
    parser.add_argument(
        "--key",
        action="append",
        default=[],
        help="a file or folder below the raw folder; repeatable",
    )
    parser.add_argument("--raw", required=True, help="the folder of raw files")
    parser.add_argument("--parsed", required=True, help="the folder of parsed corpora")
    parser.add_argument(
        "--replay",
        action="store_true",
        help="fill in positions, which three of the metrics need",
    )
    parser.add_argument(
        "--ply-buckets",
        type=int,
        default=0,
        help="folders per corpus in a new store's plies",
    )
    filter_group = parser.add_argument_group("which games to keep")
    filter_group.add_argument("--rating-band", choices=[*RATING_BANDS, UNKNOWN, ""])
    filter_group.add_argument("--time-control", choices=[*SPEEDS, UNKNOWN, ""])
    filter_group.add_argument("--date-from", metavar="YYYY-MM-DD")
    filter_group.add_argument("--date-to", metavar="YYYY-MM-DD")
    filter_group.add_argument("--sample-rate", type=float)


def _run_ingest(spark: SparkSession, given: argparse.Namespace) -> None:
    filters = CorpusFilter(
        given.rating_band,
        given.time_control,
        given.date_from,
        given.date_to,
        given.sample_rate,
    )
    source = CorpusSource(given.source_type, tuple(given.key), given.month)
    store = CorpusStore(spark, given.parsed, ply_buckets=given.ply_buckets)
    ingest(
        [IngestRequest(given.corpus_id, source, filters, given.replay)],
        given.raw,
        store,
    )


def _add_analyze_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_analyze)
    parser.add_argument("--corpus-id", required=True)
    parser.add_argument("--parsed", required=True, help="the folder of parsed corpora")
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for collections, cache and run records",
    )
    parser.add_argument(
        "--metrics",
        help=f"comma-separated, out of {', '.join(ALL_METRICS)}; all by default",
    )
    parser.add_argument(
        "--book-plies",
        type=int,
        default=0,
        help="opening plies to leave out of positions",
    )
    parser.add_argument(
        "--min-reach",
        type=int,
        default=1,
        help="fewest games for a position to be published",
    )
    parser.add_argument(
        "--min-support", type=int, default=1, help="fewest moves for a tricky position"
    )
    parser.add_argument(
        "--job-id", help="the name in run records; the corpus by default"
    )
    parser.add_argument(
        "--application",
        help="the application named in run records; Spark's id by default",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="do nothing if the job's last attempt succeeded",
    )
    mirror_group = parser.add_argument_group("copying collections to another store")
    mirror_group.add_argument("--mirror-format", help="a Spark data source")
    mirror_group.add_argument(
        "--mirror-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="repeatable",
    )


def _run_analyze(spark: SparkSession, given: argparse.Namespace) -> None:
    options = dict(option.split("=", 1) for option in given.mirror_option)
    mirror = Connector(given.mirror_format, options) if given.mirror_format else None
    metric_store = MetricStore(spark, given.output, mirror)
    run_log = RunLog(spark, f"{given.output}/runs", mirror)
    job = AnalysisJob(
        CorpusStore(spark, given.parsed), metric_store, run_log, given.application
    )
    thresholds = given.book_plies, given.min_reach, given.min_support
    request = AnalysisRequest(
        given.corpus_id, select_metrics(given.metrics), *thresholds, given.job_id
    )
    if given.resume and job.histories([request])[0].done:
        print(f"{request.job} is already done")
        return
    for metric, published in job.run(request).published.items():
        print(f"{metric}: {published.documents} documents")


def _add_upsert_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_upsert)
    parser.add_argument(
        "--texts", required=True, help="Parquet with the columns of pgn_texts"
    )
    parser.add_argument("--parsed", required=True, help="the folder of parsed corpora")


def _run_upsert(spark: SparkSession, given: argparse.Namespace) -> None:
    upsert_games(
        spark.read.schema(PGN_TEXTS).parquet(given.texts),
        CorpusStore(spark, given.parsed),
    )


def _add_backfill_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_backfill)
    parser.add_argument("--parsed", required=True, help="the folder of parsed corpora")
    parser.add_argument(
        "--corpus-id", action="append", help="repeatable; all corpora by default"
    )


def _run_backfill(spark: SparkSession, given: argparse.Namespace) -> None:
    store = CorpusStore(spark, given.parsed)
    backfill_replay(store.plies.read(given.corpus_id), store)


def _add_merge_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_merge)
    parser.add_argument("--parsed", required=True, help="the folder of parsed corpora")
    parser.add_argument(
        "--source", action="append", required=True, help="a corpus to merge; repeatable"
    )
    parser.add_argument(
        "--corpus-id",
        required=True,
        help="the corpus to overwrite with the merged games",
    )


def _run_merge(spark: SparkSession, given: argparse.Namespace) -> None:
    store = CorpusStore(spark, given.parsed)
    merge_corpora(
        store.games.read(given.source),
        store.plies.read(given.source),
        store,
        given.corpus_id,
    )


def _add_compact_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_compact)
    parser.add_argument(
        "tables",
        nargs="+",
        metavar="TABLE",
        help="a partitioned table, such as <parsed>/plies",
    )
    parser.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size of file to aim at",
    )


def _run_compact(spark: SparkSession, given: argparse.Namespace) -> None:
    for table in given.tables:
        print(
            f"{table}: {compact_table(spark, table, given.target_bytes)} folders rewritten"
        )


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_stream)
    parser.add_argument("job", choices=_STREAMING_JOBS)
    parser.add_argument(
        "--inbox",
        required=True,
        help="the folder in which each feed lands in a subfolder",
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the job's tables and checkpoint"
    )
    parser.add_argument(
        "--every",
        help="such as '1 minute'; without it the job works off what is there and stops",
    )


def _run_stream(spark: SparkSession, given: argparse.Namespace) -> None:
    _STREAMING_JOBS[given.job](spark, given.output).watch(
        given.inbox, every=given.every
    ).awaitTermination()


def _add_query_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_query)
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name:30}{query.__doc__}" for name, query in QUERIES.items()
    )
    parser.add_argument("name", choices=QUERIES, metavar="NAME")
    parser.add_argument("--tables", required=True, help="the folder of input tables")
    parser.add_argument(
        "--result",
        help="a new Parquet folder for the result; without it the first rows are shown",
    )


def _run_query(spark: SparkSession, given: argparse.Namespace) -> None:
    result_df = QUERIES[given.name](spark, given.tables)
    if given.result:
        result_df.write.parquet(given.result)
    else:
        result_df.show(truncate=60)
