SELECT corpus_id, eco, opening_name, count(*) AS game_count,
       avg((result = '1-0')::INT) AS white_win_rate, avg((result = '0-1')::INT) AS black_win_rate,
       avg((result = '1/2-1/2')::INT) AS draw_rate
FROM games WHERE eco <> '' GROUP BY ALL
