"""The five published metrics: openings, endgames, positions, tricky positions and the corpus summary.

Each is computed per corpus, for any number of corpora in one pass. Input rows are not deduplicated: a games
row that is stored twice counts twice. A threshold may be a column that depends on ``corpus_id``, so that
corpora with different settings can share a pass. Metrics over a game's moves detect skewed game ids first,
unless precomputed skewed keys are passed as ``crowds``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyworks.functions.arrays import prevent_inlining
from plyworks.functions.quality import BLUNDER_CP
from plyworks.functions.results import count_results, result_rates, sum_results
from plyworks.functions.tags import UNKNOWN
from plyworks.operators.games import (
    HAS_EVAL,
    IS_REPLAYED,
    move_loss,
    move_think_time,
    position,
)
from plyworks.operators.material import board, in_endgame, with_material
from plyworks.operators.skew import SkewedKeys, segmented_lags
from plyworks.operators.summary import DISTRIBUTIONS, summary_counts
from plyworks.runtime.workspace import materialize
from plyworks.schemas import GAME_KEY

OPENING_KEY = ["corpus_id", "eco", "opening_name"]

# Sort a game's annotated rows by every column, so that ties on ply are broken deterministically.
_MOVE_SEGMENT = ["ply", "eval_cp"]
_MOVE_ORDER = ["clock_ms", "fen_before", "side"]


def count_opening_results(games: DataFrame) -> DataFrame:
    """Count games and results per corpus and opening, excluding games without an ECO code."""
    return (
        games.filter("eco != ''")
        .groupBy(*OPENING_KEY)
        .agg(*count_results("game_count"))
    )


def compute_opening_rates(result_counts: DataFrame) -> DataFrame:
    return result_counts.select(*OPENING_KEY, "game_count", *result_rates("game_count"))


def opening_stats(games: DataFrame) -> DataFrame:
    """Compute the game count and result rates for each opening."""
    return compute_opening_rates(count_opening_results(games))


def _resolve_skewed_games(
    plies: DataFrame, skewed_keys: SkewedKeys | None
) -> SkewedKeys:
    return SkewedKeys.find(plies, GAME_KEY) if skewed_keys is None else skewed_keys


def _distinct_items_per_game(
    games: DataFrame,
    plies: DataFrame,
    extract_items: Callable[[DataFrame], DataFrame],
    crowds: SkewedKeys | None,
) -> DataFrame:
    """Return each distinct ``item`` extracted from a game's plies, joined to that game's result counts.

    Pre-aggregating ``games`` prevents join fan-out when multiple games share an id.
    """
    crowds = _resolve_skewed_games(plies, crowds)

    def count_game_results(game_rows: DataFrame) -> DataFrame:
        return game_rows.groupBy(*GAME_KEY).agg(*count_results("games"))

    def join_non_skewed(ply_rows: DataFrame, game_rows: DataFrame) -> DataFrame:
        items = extract_items(ply_rows).withColumn(
            "item", prevent_inlining(F.col("item"))
        )
        item_sets = items.groupBy(*GAME_KEY).agg(F.expr("collect_set(item) AS item"))
        return item_sets.join(count_game_results(game_rows), GAME_KEY).withColumn(
            "item", F.explode("item")
        )

    def join_skewed(ply_rows: DataFrame, game_rows: DataFrame) -> DataFrame:
        return crowds.join(
            extract_items(ply_rows).distinct(), count_game_results(game_rows)
        )

    return crowds.either_way(
        plies, games, ordinary=join_non_skewed, crowded=join_skewed
    )


def endgame_items(plies: DataFrame) -> DataFrame:
    """Return the game key and an ``item`` struct of material signature and stronger side for each endgame ply."""
    boards = plies.filter(in_endgame()).select(*GAME_KEY, board())
    return with_material(boards).selectExpr(
        *GAME_KEY, "struct(material_signature, stronger_is_white) AS item"
    )


def endgame_stats(
    games: DataFrame, plies: DataFrame, crowds: SkewedKeys | None = None
) -> DataFrame:
    """Compute frequency and the stronger side's result rates per material signature. Unfinished games count as draws."""
    result_counts = (
        _distinct_items_per_game(games, plies, endgame_items, crowds)
        .groupBy("corpus_id", "item.material_signature")
        .agg(
            F.expr("sum(games) AS frequency"),
            F.expr("sum(if(item.stronger_is_white, white_wins, black_wins)) AS wins"),
            F.expr("sum(if(item.stronger_is_white, black_wins, white_wins)) AS losses"),
        )
    )
    return result_counts.selectExpr(
        "corpus_id",
        "material_signature",
        "frequency",
        "wins / frequency AS stronger_side_win_rate",
        "(frequency - wins - losses) / frequency AS draw_rate",
        "losses / frequency AS stronger_side_loss_rate",
    )


def count_position_results(
    games: DataFrame,
    plies: DataFrame,
    book_plies: Column | int = 0,
    crowds: SkewedKeys | None = None,
) -> DataFrame:
    """Count games and results per corpus and position, skipping the first ``book_plies`` plies of each game."""

    def extract_positions(df: DataFrame) -> DataFrame:
        return (
            df.filter(IS_REPLAYED)
            .filter(F.col("ply") > book_plies)
            .select(*GAME_KEY, position().alias("item"))
        )

    counts = (
        _distinct_items_per_game(games, plies, extract_positions, crowds)
        .groupBy("corpus_id", "item")
        .agg(*sum_results("games"))
    )
    return counts.withColumnsRenamed({"item": "normalized_fen", "games": "reach_count"})


def position_stats(
    games: DataFrame,
    plies: DataFrame,
    book_plies: Column | int = 0,
    min_reach: Column | int = 1,
    crowds: SkewedKeys | None = None,
) -> DataFrame:
    """Compute the game count and result rates for each position. Repeated positions count once per game."""
    counts = count_position_results(games, plies, book_plies, crowds).filter(
        F.col("reach_count") >= min_reach
    )
    return counts.select(
        "corpus_id", "normalized_fen", "reach_count", *result_rates("reach_count")
    )


def _select_annotated_plies(plies: DataFrame) -> DataFrame:
    return plies.filter(f"{IS_REPLAYED} AND {HAS_EVAL}").select(
        *GAME_KEY, *_MOVE_SEGMENT, *_MOVE_ORDER
    )


def _with_lag_columns(plies: DataFrame) -> DataFrame:
    """Return annotated plies with the previous annotated row's evaluation and the same side's previous clock."""
    game_window = Window.partitionBy(*GAME_KEY).orderBy(*_MOVE_SEGMENT, *_MOVE_ORDER)
    side_window = Window.partitionBy(*GAME_KEY, "side").orderBy("place")
    lagged = _select_annotated_plies(plies).withColumns(
        {
            "eval_before": F.lag("eval_cp").over(game_window),
            "place": F.row_number().over(game_window),
        }
    )
    return lagged.withColumns(
        {"clock_before": F.lag("clock_ms").over(side_window), "copies": F.expr("1L")}
    ).drop("place")


def _with_segmented_lag_columns(plies: DataFrame) -> DataFrame:
    """Compute the same lags as ``_with_lag_columns`` for skewed ids too large for one window partition.

    Every copy of a row after the first is preceded by an identical row, so its lags equal its own values.
    """
    row_counts = materialize(
        _select_annotated_plies(plies)
        .groupBy(*GAME_KEY, *_MOVE_SEGMENT, *_MOVE_ORDER)
        .count()
    )
    lag_specs = {
        "eval_before": ("eval_cp", GAME_KEY),
        "clock_before": ("clock_ms", [*GAME_KEY, "side"]),
    }
    lagged = segmented_lags(row_counts, _MOVE_SEGMENT, _MOVE_ORDER, **lag_specs)
    first_sql = "struct(eval_before, clock_before, 1L AS copies)"
    duplicates_sql = (
        "struct(eval_cp AS eval_before, clock_ms AS clock_before, count - 1 AS copies)"
    )
    weighted = lagged.selectExpr(
        *GAME_KEY,
        *_MOVE_SEGMENT,
        *_MOVE_ORDER,
        f"inline(array({first_sql}, {duplicates_sql}))",
    )
    return weighted.filter("copies > 0")


def tricky_positions(
    plies: DataFrame,
    min_support: Column | int = 1,
    blunder_cp: int = BLUNDER_CP,
    crowds: SkewedKeys | None = None,
) -> DataFrame:
    """Compute mean centipawn loss, blunder probability and mean think time for the moves from each position.

    Loss is relative to the game's previous annotated row, even if it isn't the adjacent ply. Think time is included
    only if the mover's previous clock is known, and counts as 0 if the current clock is missing.
    """
    crowds = _resolve_skewed_games(plies, crowds)
    lagged = crowds.either_way(
        plies, ordinary=_with_lag_columns, crowded=_with_segmented_lag_columns
    )
    moves = lagged.filter("eval_before IS NOT NULL").withColumns(
        {"loss": move_loss(), "think": move_think_time()}
    )
    timed_count_sql = "sum(copies) FILTER (WHERE clock_before IS NOT NULL)"
    stats = moves.groupBy("corpus_id", position()).agg(
        F.expr("sum(copies) AS support"),
        F.expr("sum(copies * loss) / sum(copies) AS avg_centipawn_loss"),
        F.expr(
            f"sum(if(loss >= {blunder_cp}, copies, 0)) / sum(copies) AS blunder_probability"
        ),
        F.expr(
            f"coalesce(sum(copies * think) / {timed_count_sql}, 0) AS avg_think_time_ms"
        ),
    )
    return stats.filter(F.col("support") >= min_support)


def summary_breakdown(games: DataFrame, plies: DataFrame) -> DataFrame:
    """Return per-corpus rating band, ending and first move distributions as (``mix``, ``key``, ``game_count``) rows."""
    return (
        summary_counts(games, plies)
        .filter(F.col("mix").isin(DISTRIBUTIONS))
        .withColumnRenamed("amount", "game_count")
    )


def corpus_summary(
    games: DataFrame,
    plies: DataFrame,
    corpora: DataFrame | None = None,
    ignore_unknown_months: bool = False,
) -> DataFrame:
    """Build one summary row per corpus, with its distributions as arrays sorted by descending frequency.

    Any corpus in ``corpora`` that has no games gets zeros and empty arrays. Months are compared as strings,
    so a single undated game sets ``date_to`` to ``unknown`` unless ``ignore_unknown_months`` is set.
    """
    counts = summary_counts(games, plies)
    if corpora is not None:
        counts = counts.union(corpora.selectExpr("corpus_id", "'listed'", "''", "0L"))
    is_month = (
        f"mix = 'month' AND key != '{UNKNOWN}'"
        if ignore_unknown_months
        else "mix = 'month'"
    )
    total_sql = "sum(if(mix = '{}', amount, 0))".format
    sorted_template = "sort_array(collect_list(struct(-amount, key, amount)) FILTER (WHERE mix = '{0}'))"
    array_template = f"transform({sorted_template}, entry -> struct(entry.key, entry.amount AS game_count))"
    summaries = counts.groupBy("corpus_id").agg(
        F.expr(f"{total_sql('month')} AS total_games"),
        F.expr(f"nvl(min(key) FILTER (WHERE {is_month}), '') AS date_from"),
        F.expr(f"nvl(max(key) FILTER (WHERE {is_month}), '') AS date_to"),
        F.expr(
            f"nvl(try_divide({total_sql('draws')}, {total_sql('month')}), 0) AS draw_rate"
        ),
        F.expr(
            f"nvl(try_divide({total_sql('plies')}, {total_sql('month')}), 0) AS avg_ply_count"
        ),
        *(
            F.expr(
                f"if({total_sql('month')} > 0, {array_template.format(name)}, array()) AS {name}"
            )
            for name in DISTRIBUTIONS
        ),
        F.expr("any(mix IN ('month', 'listed')) AS is_known"),
    )
    return summaries.filter("is_known").drop("is_known")
