WITH kept AS (
    SELECT * FROM game_plies
    WHERE normalized_fen IS NOT NULL AND regexp_full_match(year_month, '[0-9]{4}-(0[1-9]|1[0-2])')
), novelties AS (
    SELECT corpus_id, game_id, year_month, ply, san, normalized_fen FROM kept AS move
    WHERE NOT EXISTS (
        FROM kept
        WHERE kept.normalized_fen = move.normalized_fen AND kept.san = move.san AND kept.year_month < move.year_month
    )
    QUALIFY ply = min(ply) OVER (PARTITION BY corpus_id, game_id)
)
SELECT *, (
    SELECT count(DISTINCT (kept.corpus_id, kept.game_id)) FROM kept
    WHERE kept.normalized_fen = novelties.normalized_fen AND kept.year_month < novelties.year_month
) AS earlier_games
FROM novelties
