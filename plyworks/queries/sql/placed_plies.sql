-- Every plies row with its position.
SELECT *, CASE WHEN fen_before IS NOT NULL
    THEN coalesce(array_to_string(regexp_extract_all(fen_before, '[^[:space:]]+')[1:4], ' '), '')
    END AS normalized_fen
FROM plies
