SELECT ply AS depth, line, min(parent_line) AS parent_line, count(*) AS game_count,
       avg((result = '1-0')::INT) AS white_win_rate, avg((result = '0-1')::INT) AS black_win_rate,
       avg((result = '1/2-1/2')::INT) AS draw_rate
FROM book_lines JOIN game_plies USING (corpus_id, game_id, ply)
WHERE ply <= 12 GROUP BY ply, line HAVING count(*) >= 2
