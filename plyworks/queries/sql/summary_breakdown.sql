SELECT corpus_id, mix, key, count(*) AS game_count
FROM (
    SELECT corpus_id, 'rating_distribution' AS mix, rating_band AS key FROM games
    UNION ALL SELECT corpus_id, 'termination_mix', kind FROM game_endings
    UNION ALL SELECT corpus_id, 'first_moves', san FROM plies WHERE ply = 1
)
GROUP BY ALL
