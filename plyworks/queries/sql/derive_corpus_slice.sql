SELECT corpus_id, game_id, count(*) AS game_rows, coalesce(min(ply_rows), 0) AS ply_rows, min(year_month) AS first_month
FROM games
LEFT JOIN (SELECT corpus_id, game_id, count(*) AS ply_rows FROM plies GROUP BY ALL) USING (corpus_id, game_id)
WHERE rating_band = '1600-1999' AND time_control = 'blitz'
GROUP BY ALL
