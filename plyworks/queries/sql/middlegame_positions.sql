SELECT normalized_fen, count(*) AS reach_count, count(DISTINCT corpus_id) AS corpus_count, min(ply) AS first_ply,
       avg((result = '1-0')::INT) AS white_win_rate, avg((result = '0-1')::INT) AS black_win_rate,
       avg((result = '1/2-1/2')::INT) AS draw_rate
FROM (
    SELECT corpus_id, game_id, result, normalized_fen, min(ply) AS ply
    FROM game_plies WHERE ply > 12 AND normalized_fen IS NOT NULL GROUP BY ALL
)
GROUP BY ALL HAVING count(*) >= 2
