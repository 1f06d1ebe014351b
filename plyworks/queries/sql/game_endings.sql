-- Every games row with the kind of its ending.
SELECT games.*,
       CASE WHEN ends_with(last_san, '#') THEN 'mate'
            WHEN contains(lower(termination), 'time') THEN 'timeout'
            WHEN lower(termination) = 'normal' THEN 'resign'
            ELSE 'other' END AS kind
FROM games LEFT JOIN last_moves USING (corpus_id, game_id)
