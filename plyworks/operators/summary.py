"""Corpus summary counts, computed in one scan of the games and one of the plies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.results import DRAW, parse_termination, termination_kind
from plyworks.operators.outcomes import last_moves
from plyworks.runtime.workspace import materialize
from plyworks.schemas import GAME_KEY

DISTRIBUTIONS = ["rating_distribution", "termination_mix", "first_moves"]

_FACT_COLUMNS = "(mix, key, amount, timeouts, resignations)"


def summary_counts(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Sum ``amount`` by corpus, ``mix`` and ``key`` for ``DISTRIBUTIONS``, games per ``month``, ``draws`` and ``plies``.

    Each row is unpivoted into a few numeric facts, so a single hash aggregate handles them all. A game ends in
    checkmate if its last mating ply comes after its last non-mating ply. Plies are rescanned only when games that
    share an ID have both kinds on their last ply, in which case the maximum move breaks the tie.
    """
    facts = _build_game_facts(games).unionByName(
        _build_ply_facts(plies), allowMissingColumns=True
    )
    totals = facts.groupBy("corpus_id", "mix", "key").agg(
        *(F.sum(name).alias(name) for name in ("amount", "timeouts", "resignations")),
        *(F.max(name).alias(name) for name in ("last_mate", "last_other")),
    )
    termination_counts = "map('timeout', timeouts, 'resign', resignations, 'other', amount - timeouts - resignations)"
    is_mate = "last_mate > last_other OR last_mate IS NOT NULL AND last_other IS NULL"
    counts = materialize(
        totals.selectExpr(
            "corpus_id",
            "if(mix = 'game', 'termination_mix', mix) AS mix",
            "if(last_mate = last_other, key, NULL) AS game_id",
            f"explode(if(mix != 'game', map(key, amount), if({is_mate}, map('mate', amount), {termination_counts})))",
        )
        .filter("value != 0")
        .groupBy("corpus_id", "mix", "key", "game_id")
        .agg(F.expr("sum(value) AS amount"))
    )
    ambiguous_games = counts.filter("game_id IS NOT NULL")
    if ambiguous_games.isEmpty():
        return counts.drop("game_id")
    counts_with_last_move = counts.join(
        last_moves(plies.join(ambiguous_games, GAME_KEY, "left_semi")), GAME_KEY, "left"
    )
    resolved_key = termination_kind(F.col("key"), F.col("last_san")).alias("key")
    return counts_with_last_move.groupBy("corpus_id", "mix", resolved_key).agg(
        F.expr("sum(amount) AS amount")
    )


def _build_game_facts(games: DataFrame) -> DataFrame:
    fact_exprs = [
        "'game', game_id, 1, int(stated = 'timeout'), int(stated = 'resign')",
        "'rating_distribution', rating_band, 1, 0, 0",
        "'month', year_month, 1, 0, 0",
        f"'draws', '', int(result = '{DRAW}'), 0, 0",
        "'plies', '', ply_count, 0, 0",
    ]
    with_termination = games.withColumn(
        "stated", parse_termination(F.col("termination"))
    )
    return with_termination.selectExpr(
        "corpus_id",
        f"stack({len(fact_exprs)}, {', '.join(fact_exprs)}) AS {_FACT_COLUMNS}",
    )


def _build_ply_facts(plies: DataFrame) -> DataFrame:
    fact_type_expr = (
        "explode(if(ply = 1, array('game', 'first_moves'), array('game'))) AS mix"
    )
    return plies.selectExpr("*", fact_type_expr).selectExpr(
        "corpus_id",
        "mix",
        "if(mix = 'game', game_id, san) AS key",
        "int(mix != 'game') AS amount",
        "if(mix = 'game' AND endswith(san, '#'), ply, NULL) AS last_mate",
        "if(mix = 'game' AND NOT endswith(san, '#'), ply, NULL) AS last_other",
    )
