WITH plays AS (
    SELECT DISTINCT corpus_id, game_id, result, normalized_fen, san FROM game_plies WHERE normalized_fen IS NOT NULL
)
SELECT normalized_fen, san, count(*) AS game_count,
       count(*) / sum(count(*)) OVER (PARTITION BY normalized_fen) AS share,
       avg((result = '1-0')::INT) AS white_win_rate, avg((result = '0-1')::INT) AS black_win_rate,
       avg((result = '1/2-1/2')::INT) AS draw_rate,
       (row_number() OVER (PARTITION BY normalized_fen ORDER BY count(*) DESC, san))::INT AS popularity
FROM plays
WHERE normalized_fen IN (SELECT normalized_fen FROM plays GROUP BY ALL HAVING count(DISTINCT (corpus_id, game_id)) >= 2)
GROUP BY normalized_fen, san
