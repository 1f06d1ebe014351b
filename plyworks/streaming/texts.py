"""Streaming jobs over PGN game texts, where duplicates and corrections can arrive in any order."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plyworks.functions.results import RESULT_COUNT_COLUMNS
from plyworks.operators.metrics import OPENING_KEY, compute_opening_rates
from plyworks.operators.parsing import get_latest_versions, parse_games
from plyworks.operators.players import merge_sessions, unpivot_players
from plyworks.runtime.workspace import persisted
from plyworks.schemas import (
    GAME_KEY,
    GAMES,
    LONG,
    RESULT_TALLIES,
    STRING,
    TIMESTAMP,
    schema,
)
from plyworks.sinks.corpus_table import CorpusTable, collect_corpus_ids
from plyworks.sinks.metric_store import MetricStore
from plyworks.streaming.job import StreamingJob
from plyworks.streaming.tables import UpsertTable, TotalsTable

LATE_AFTER_HOURS = 24


class TextJob(StreamingJob):
    """Base class for jobs whose only input is the stream of PGN game texts."""

    FEEDS = ("pgn_texts",)


class LatestGames(TextJob):
    """Upserts the latest version of each game. A late-arriving older version only increments ``deliveries``."""

    @cached_property
    def games(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.folder}/games",
            schema(GAMES, text_id=LONG, deliveries=LONG),
            GAME_KEY,
        )

    def writer(self, texts_df: DataFrame) -> DataStreamWriter:
        latest_df = get_latest_versions(
            parse_games(texts_df),
            *(name for name in GAMES.names if name not in GAME_KEY),
        )
        return latest_df.writeStream.outputMode("update").foreachBatch(self.games.write)

    def result(self) -> DataFrame:
        return self.games.read()


class OpeningStats(TextJob):
    """Maintains the openings collection, as published by the analysis job, over the latest version of each game.

    The job stores each game's contribution to the counts and retracts it when a correction replaces the game. Each
    batch then republishes the affected corpora.
    """

    @cached_property
    def counted(self) -> UpsertTable:
        table_schema = schema(
            corpus_id=STRING,
            game_id=STRING,
            eco=STRING,
            opening_name=STRING,
            result=STRING,
        )
        return UpsertTable(
            self.spark, f"{self.folder}/counted_games", table_schema, GAME_KEY
        )

    @cached_property
    def tallies(self) -> TotalsTable:
        table_schema = schema(
            schema(corpus_id=STRING, eco=STRING, opening_name=STRING, game_count=LONG),
            RESULT_TALLIES,
        )
        return TotalsTable(
            self.spark, f"{self.folder}/tallies", table_schema, OPENING_KEY
        )

    @cached_property
    def openings(self) -> CorpusTable:
        return MetricStore(self.spark, self.folder).collection("openings")

    def writer(self, texts_df: DataFrame) -> DataStreamWriter:
        latest_df = get_latest_versions(
            parse_games(texts_df), *self.counted.values
        ).select(self.counted.columns.names)
        return latest_df.writeStream.outputMode("update").foreachBatch(self.apply_batch)

    def apply_batch(self, games_df: DataFrame, batch_id: int) -> None:
        result_aggs = [
            F.expr(f"sum(if(result = '{result}', sign, 0)) AS {name}")
            for name, result in RESULT_COUNT_COLUMNS.items()
        ]
        current_df = self.counted.write(games_df, batch_id)
        previous_df = self.counted.read(
            before=batch_id, having=current_df.select(*GAME_KEY)
        )
        signed_df = previous_df.selectExpr("*", "-1 AS sign").union(
            current_df.selectExpr("*", "1 AS sign")
        )
        changes_df = (
            signed_df.filter("eco != ''")
            .groupBy(*OPENING_KEY)
            .agg(F.expr("sum(sign) AS game_count"), *result_aggs)
        )
        corpus_ids = collect_corpus_ids(self.tallies.write(changes_df, batch_id))
        self.openings.overwrite(
            compute_opening_rates(
                self.tallies.read().filter(F.col("corpus_id").isin(corpus_ids))
            ),
            corpus_ids,
        )

    def result(self) -> DataFrame:
        return self.openings.read()


class HourlyActivity(TextJob):
    """Counts games per UTC start hour and time control, split into on-time (received within a day) and late.

    A game is on time if any of its deliveries is. The job counts all games seen and games seen on time.
    Both counts increase monotonically, so the result is independent of arrival order.
    """

    @cached_property
    def hours(self) -> UpsertTable:
        table_schema = schema(
            hour_start=TIMESTAMP,
            time_control=STRING,
            on_time_games=LONG,
            late_games=LONG,
        )
        return UpsertTable(
            self.spark,
            f"{self.folder}/hours",
            table_schema,
            ["hour_start", "time_control"],
        )

    def writer(self, texts_df: DataFrame) -> DataStreamWriter:
        is_on_time = f"unix_micros(received_at) - unix_micros(start) <= {LATE_AFTER_HOURS * 3600 * 10**6}"
        tags = f"CASE WHEN {is_on_time} THEN array('seen', 'on time') WHEN start IS NOT NULL THEN array('seen') END"
        tagged_df = parse_games(texts_df).selectExpr(
            *GAME_KEY, "start", "time_control", f"explode({tags}) AS mark"
        )
        hour_start = F.expr(
            "timestamp_seconds(unix_seconds(start) - pmod(unix_seconds(start), 3600)) AS hour_start"
        )
        counts_df = (
            tagged_df.dropDuplicates()
            .groupBy(hour_start, "time_control")
            .agg(
                F.expr("count_if(mark = 'on time') AS on_time_games"),
                F.expr(
                    "count_if(mark = 'seen') - count_if(mark = 'on time') AS late_games"
                ),
            )
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(self.hours.write)

    def result(self) -> DataFrame:
        return self.hours.read()


class PlayerSessions(TextJob):
    """Sessionizes each player's games, with a maximum gap of 30 minutes between start times.

    New games are merged with their players' stored sessions, so a late-arriving game can extend a session or
    merge two. Only changed sessions are written, as a retraction of the old row and an insert of the new one.
    """

    @cached_property
    def sessions(self) -> TotalsTable:
        key_schema = schema(
            player=STRING,
            session_start=TIMESTAMP,
            last_start=TIMESTAMP,
            game_count=LONG,
        )
        return TotalsTable(
            self.spark,
            f"{self.folder}/sessions",
            schema(key_schema, stands=LONG),
            key_schema.names,
        )

    def writer(self, texts_df: DataFrame) -> DataStreamWriter:
        games_df = (
            unpivot_players(parse_games(texts_df))
            .select("player", "game_id", "start")
            .filter("start IS NOT NULL")
        )
        return games_df.dropDuplicates().writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, games_df: DataFrame, batch_id: int) -> None:
        with persisted(
            games_df.selectExpr("player", "start", "start", "1L")
        ) as intervals_df:
            stored_df = self.sessions.read(
                before=batch_id, having=intervals_df.select("player").distinct()
            ).drop("stands")
            merged_df = merge_sessions(stored_df.union(intervals_df))
            signed_df = stored_df.selectExpr("*", "-1L AS stands").union(
                merged_df.selectExpr("*", "1L")
            )
            changes_df = (
                signed_df.groupBy(*self.sessions.key)
                .agg(F.expr("sum(stands) AS stands"))
                .filter("stands != 0")
            )
            self.sessions.write(changes_df, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read().drop("stands")
