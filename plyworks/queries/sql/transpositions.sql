WITH visits AS (
    SELECT corpus_id, game_id, normalized_fen, arg_min(parent_line, ply) AS route
    FROM book_lines WHERE ply >= 2 AND normalized_fen IS NOT NULL GROUP BY ALL
)
SELECT normalized_fen, count(*) AS routes, sum(followers)::BIGINT AS game_count,
       first(route ORDER BY followers DESC, route) AS main_route, max(followers) AS main_route_games
FROM (SELECT normalized_fen, route, count(*) AS followers FROM visits GROUP BY ALL)
GROUP BY ALL HAVING count(*) >= 2
