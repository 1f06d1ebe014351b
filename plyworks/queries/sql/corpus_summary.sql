WITH headlines AS (
    SELECT corpus_id, count(*) AS total_games, min(year_month) AS date_from, max(year_month) AS date_to,
           avg((result = '1/2-1/2')::INT) AS draw_rate, avg(ply_count) AS avg_ply_count
    FROM games GROUP BY ALL
), mixes AS (
    SELECT corpus_id, mix, list({'key': key, 'game_count': game_count} ORDER BY game_count DESC, key) AS entries
    FROM summary_breakdown SEMI JOIN games USING (corpus_id) GROUP BY ALL
)
SELECT corpus_id, coalesce(total_games, 0) AS total_games,
       coalesce(date_from, '') AS date_from, coalesce(date_to, '') AS date_to,
       coalesce(draw_rate, 0) AS draw_rate, coalesce(avg_ply_count, 0) AS avg_ply_count,
       coalesce(bands.entries, []) AS rating_distribution, coalesce(endings.entries, []) AS termination_mix,
       coalesce(openers.entries, []) AS first_moves
FROM (SELECT corpus_id FROM corpora UNION SELECT corpus_id FROM games)
LEFT JOIN headlines USING (corpus_id)
LEFT JOIN (SELECT * FROM mixes WHERE mix = 'rating_distribution') AS bands USING (corpus_id)
LEFT JOIN (SELECT * FROM mixes WHERE mix = 'termination_mix') AS endings USING (corpus_id)
LEFT JOIN (SELECT * FROM mixes WHERE mix = 'first_moves') AS openers USING (corpus_id)
