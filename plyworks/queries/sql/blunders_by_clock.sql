SELECT time_control, rating_band,
       list_max([step FOR step IN [0, 10, 30, 60, 180, 600] IF step = 0 OR own.clock_ms >= 1000 * step])
           AS clock_from_s,
       count(*) AS moves, count(*) FILTER (is_blunder) AS blunders, avg(is_blunder::INT) AS blunder_rate,
       count(DISTINCT (move.corpus_id, move.game_id)) AS game_count
FROM move_quality AS move
JOIN game_plies AS own
    ON own.corpus_id = move.corpus_id AND own.game_id = move.game_id AND own.ply = move.ply::BIGINT - 2
WHERE cp_loss IS NOT NULL AND own.clock_ms IS NOT NULL
GROUP BY ALL
