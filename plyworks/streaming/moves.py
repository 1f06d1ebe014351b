"""Streaming jobs over parsed moves, which may be duplicated or arrive out of order.

Stream-stream joins send all rows for a join key to one task, and a third of a stream can share the game id ``?``. To
handle this skew, these jobs store deduplicated facts and pair new ones in batch queries, where hot keys can be salted.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plyworks.functions.quality import BLUNDER_CP, is_blunder
from plyworks.functions.results import outcome
from plyworks.operators.games import HAS_EVAL, move_loss
from plyworks.operators.metrics import endgame_items
from plyworks.operators.skew import SkewedKeys, salted_join
from plyworks.runtime.workspace import persisted
from plyworks.schemas import BOOLEAN, GAME_KEY, INT, LONG, STRING, schema
from plyworks.streaming.job import StreamingJob
from plyworks.streaming.tables import FactTable, TotalsTable

_GAME_KEY_SCHEMA = schema(game_id=STRING, corpus_id=STRING)
_MOVE_SCHEMA = schema(_GAME_KEY_SCHEMA, ply=INT, side=STRING, san=STRING)


class BlunderAlerts(StreamingJob):
    """Appends one alert per blunder, as soon as both the move and the previous ply have arrived."""

    FEEDS = ("plies",)

    @cached_property
    def moves(self) -> FactTable:
        return FactTable(
            self.spark, f"{self.folder}/moves", schema(_MOVE_SCHEMA, eval_cp=INT)
        )

    @cached_property
    def alerts(self) -> FactTable:
        return FactTable(
            self.spark, f"{self.folder}/alerts", schema(_MOVE_SCHEMA, cp_loss=LONG)
        )

    def writer(self, plies_df: DataFrame) -> DataStreamWriter:
        return (
            plies_df.filter(HAS_EVAL)
            .select(self.moves.key)
            .writeStream.foreachBatch(self.apply_batch)
        )

    def apply_batch(self, moves: DataFrame, batch_id: int) -> None:
        with (
            persisted(moves.select(*GAME_KEY).distinct()) as keys_df,
            persisted(self.moves.read(before=batch_id, having=keys_df)) as old_df,
        ):
            new_df = self.moves.add(moves, old_df, batch_id)
            self.alerts.add(
                find_new_blunders(old_df, new_df),
                self.alerts.read(before=batch_id, having=keys_df),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.alerts.read().selectExpr("corpus_id", "* EXCEPT (corpus_id)")


def find_new_blunders(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return blunders where the move, the previous ply or both are new. Non-skewed games are shuffled only once."""
    moves = old_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    return SkewedKeys.find(moves, GAME_KEY).either_way(
        moves, ordinary=_find_blunders_grouped, crowded=_find_blunders_joined
    )


def _find_blunders_grouped(moves: DataFrame) -> DataFrame:
    prev_ply_window = (
        Window.partitionBy(*GAME_KEY)
        .orderBy(F.col("ply").cast("long"))
        .rangeBetween(-1, -1)
    )
    prev_evals = F.expr(
        "collect_set(struct(eval_cp AS eval_before, is_new AS follows_new))"
    ).over(prev_ply_window)
    pairs_df = moves.withColumn("earlier", prev_evals).selectExpr(
        "*", "inline(earlier)"
    )
    return _filter_blunders(pairs_df.filter("is_new OR follows_new"))


def _find_blunders_joined(moves: DataFrame) -> DataFrame:
    old_df = moves.filter("NOT is_new")
    new_df = moves.filter("is_new")
    return find_blunders(new_df, moves).union(find_blunders(old_df, new_df))


def _filter_blunders(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.select(*_MOVE_SCHEMA.names, move_loss().alias("cp_loss")).filter(
        is_blunder(F.col("cp_loss"))
    )


def find_blunders(moves: DataFrame, prev_moves_df: DataFrame) -> DataFrame:
    """Return each move with its ``cp_loss`` for every previous-ply evaluation that makes it a blunder.

    Previous evaluations are binned into bands of width ``BLUNDER_CP``, and only bands far enough from the move's own
    evaluation are exploded. The join is salted to spread hot (game, ply) keys across all tasks.
    """
    grouped = prev_moves_df.groupBy(
        *GAME_KEY,
        F.expr("ply + 1L AS ply"),
        F.expr(f"floor(eval_cp / {BLUNDER_CP}) AS band"),
    )
    bands_df = grouped.agg(F.expr("collect_set(eval_cp) AS evaluations"))
    joined_df = salted_join(
        moves, bands_df, [*GAME_KEY, "ply"], spread_by=["san", "eval_cp"]
    )
    move_band = f"floor(eval_cp / {BLUNDER_CP})"
    candidates_df = joined_df.filter(
        f"if(side = 'white', band > {move_band}, band < {move_band})"
    )
    return _filter_blunders(
        candidates_df.withColumn("eval_before", F.explode("evaluations"))
    )


class EndgameStats(StreamingJob):
    """Maintains the endgames collection across all corpora from a stream of games and a stream of their moves.

    Both sides are deduplicated, so each (endgame, game result) pair is new in exactly one batch regardless of
    arrival order, and the totals never need retractions.
    """

    FEEDS = ("games", "plies")

    @cached_property
    def results(self) -> FactTable:
        return FactTable(
            self.spark,
            f"{self.folder}/results",
            schema(_GAME_KEY_SCHEMA, result=STRING),
        )

    @cached_property
    def reached(self) -> FactTable:
        table_schema = schema(
            _GAME_KEY_SCHEMA, material_signature=STRING, stronger_is_white=BOOLEAN
        )
        return FactTable(self.spark, f"{self.folder}/reached", table_schema)

    @cached_property
    def endgames(self) -> TotalsTable:
        table_schema = schema(
            material_signature=STRING,
            frequency=LONG,
            wins=LONG,
            draws=LONG,
            losses=LONG,
        )
        return TotalsTable(
            self.spark, f"{self.folder}/endgames", table_schema, ["material_signature"]
        )

    def writer(self, games_df: DataFrame, plies_df: DataFrame) -> DataStreamWriter:
        endgames_df = endgame_items(plies_df).select(*GAME_KEY, "item.*")
        facts_df = endgames_df.unionByName(
            games_df.select(self.results.key), allowMissingColumns=True
        )
        return facts_df.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, facts_df: DataFrame, batch_id: int) -> None:
        with persisted(facts_df.distinct()) as deduped_df:
            keys_df = deduped_df.select(*GAME_KEY)
            old_results_df, old_endgames_df = (
                table.read(batch_id, keys_df) for table in (self.results, self.reached)
            )
            new_results_df = self.results.add(
                deduped_df.filter("result IS NOT NULL"), old_results_df, batch_id
            )
            new_endgames_df = self.reached.add(
                deduped_df.filter("material_signature IS NOT NULL"),
                old_endgames_df,
                batch_id,
            )
            pairs_df = new_endgames_df.join(
                old_results_df.union(new_results_df), GAME_KEY
            ).union(old_endgames_df.join(new_results_df, GAME_KEY))
            outcomes_df = pairs_df.withColumn(
                "outcome", outcome(F.col("result"), F.col("stronger_is_white"))
            )
            changes_df = outcomes_df.groupBy("material_signature").agg(
                F.expr("count(*) AS frequency"),
                F.expr("count_if(outcome = 'win') AS wins"),
                F.expr("count_if(outcome = 'draw') AS draws"),
                F.expr("count_if(outcome = 'loss') AS losses"),
            )
            self.endgames.write(changes_df, batch_id)

    def result(self) -> DataFrame:
        return self.endgames.read()
