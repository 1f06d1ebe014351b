WITH RECURSIVE favourites AS (
    SELECT rating_band, normalized_fen, san, count(DISTINCT (corpus_id, game_id)) AS game_count
    FROM game_plies WHERE normalized_fen IS NOT NULL GROUP BY rating_band, normalized_fen, san HAVING game_count >= 2
    QUALIFY row_number() OVER (PARTITION BY rating_band, normalized_fen ORDER BY game_count DESC, san) = 1
), successors AS (
    SELECT move.rating_band, move.normalized_fen, move.san, reply.normalized_fen AS successor
    FROM game_plies AS move
    JOIN sound_plies AS reply
        ON reply.corpus_id = move.corpus_id AND reply.game_id = move.game_id AND reply.ply = move.ply::BIGINT + 1
    WHERE reply.normalized_fen IS NOT NULL
    GROUP BY move.rating_band, move.normalized_fen, move.san, reply.normalized_fen
    QUALIFY row_number() OVER (
        PARTITION BY move.rating_band, move.normalized_fen, move.san ORDER BY count(*) DESC, reply.normalized_fen
    ) = 1
), steps AS (
    SELECT * FROM favourites LEFT JOIN successors USING (rating_band, normalized_fen, san)
), walk AS (
    SELECT *, [normalized_fen] AS visited FROM steps
    WHERE normalized_fen = 'rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq -'
    UNION ALL
    SELECT steps.*, list_append(visited, steps.normalized_fen)
    FROM walk JOIN steps ON steps.rating_band = walk.rating_band AND steps.normalized_fen = walk.successor
    WHERE NOT list_contains(visited, steps.normalized_fen)
)
SELECT rating_band, len(visited)::INT AS step, normalized_fen, san, game_count FROM walk
