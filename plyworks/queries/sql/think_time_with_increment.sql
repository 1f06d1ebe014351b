WITH increments AS (
    SELECT text_id, string_split(rtrim(tags['TimeControl'], '+'), '+') AS pieces,
           coalesce(if(len(pieces) = 2, try_cast(regexp_extract(pieces[2], '^-?[0-9]+$') AS INT), 0), 0)::BIGINT * 1000
               AS increment_ms
    FROM tagged_texts
)
SELECT move.text_id, move.ply, if(move.ply % 2 = 1, 'white', 'black') AS side, increment_ms,
       greatest(0, increment_ms + earlier.clock_ms - move.clock_ms) AS think_ms
FROM parse_annotations AS move
JOIN parse_annotations AS earlier ON earlier.text_id = move.text_id AND earlier.ply = move.ply - 2
JOIN increments ON increments.text_id = move.text_id
WHERE move.clock_ms IS NOT NULL AND earlier.clock_ms IS NOT NULL
