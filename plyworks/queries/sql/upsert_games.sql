SELECT games.*, coalesce(ply_rows, 0) AS ply_rows
FROM games
ANTI JOIN feed_games USING (corpus_id, game_id)
LEFT JOIN (SELECT corpus_id, game_id, count(*) AS ply_rows FROM plies GROUP BY ALL) USING (corpus_id, game_id)
UNION ALL BY NAME
SELECT * EXCLUDE (text_id, deliveries), ply_count::BIGINT AS ply_rows FROM stream_latest_games
