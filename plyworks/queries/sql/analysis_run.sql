WITH requests AS (
    SELECT request_id, corpus_id, coalesce(book_plies, 0) AS book_plies, coalesce(min_reach, 1) AS min_reach,
           coalesce(min_support, 1) AS min_support,
           ['openings', 'endgames', 'positions', 'tricky', 'summary'] AS known,
           list_intersect([lower(trim(name)) FOR name IN string_split(coalesce(jobs, ''), ',')], known) AS named
    FROM analysis_requests SEMI JOIN games USING (corpus_id)
), reached AS (
    SELECT DISTINCT request_id, min_reach, corpus_id, game_id, normalized_fen
    FROM requests JOIN placed_plies USING (corpus_id) WHERE ply > book_plies AND fen_before IS NOT NULL
), published AS (
    SELECT request_id, 'openings' AS metric, game_count AS amount FROM requests JOIN opening_stats USING (corpus_id)
    UNION ALL
    SELECT request_id, 'endgames', frequency FROM requests JOIN endgame_stats USING (corpus_id)
    UNION ALL
    SELECT request_id, 'positions', count(*) FROM reached JOIN games USING (corpus_id, game_id)
    GROUP BY request_id, min_reach, normalized_fen HAVING count(*) >= min_reach
    UNION ALL
    SELECT request_id, 'tricky', support FROM requests JOIN tricky_positions USING (corpus_id)
    WHERE support >= min_support
    UNION ALL
    SELECT request_id, 'summary', count(*) FROM requests JOIN games USING (corpus_id) GROUP BY request_id
)
SELECT request_id, metric, corpus_id, count(amount) AS documents, coalesce(sum(amount), 0)::BIGINT AS total
FROM (SELECT request_id, corpus_id, unnest(if(len(named) > 0, named, known)) AS metric FROM requests)
LEFT JOIN published USING (request_id, metric)
GROUP BY ALL
