SELECT eco, rating_band, time_control, count(*) AS game_count,
       count(*) / sum(count(*)) OVER (PARTITION BY rating_band, time_control) AS share,
       avg((result = '1-0')::INT) AS white_win_rate, avg((result = '0-1')::INT) AS black_win_rate,
       avg((result = '1/2-1/2')::INT) AS draw_rate
FROM games WHERE eco <> '' GROUP BY eco, CUBE (rating_band, time_control)
