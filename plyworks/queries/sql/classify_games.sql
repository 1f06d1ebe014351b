WITH numbers AS (
    SELECT text_id,
           [try_cast(regexp_extract(piece, '^-?[0-9]+$') AS INT)::BIGINT
            FOR piece IN string_split(rtrim(tags['TimeControl'], '+'), '+')] AS clock,
           CASE len(clock) WHEN 1 THEN clock[1] WHEN 2 THEN clock[1] + 40 * clock[2] END AS duration,
           coalesce(trunc((white_elo::BIGINT + black_elo) / 2)::INT, white_elo, black_elo) AS game_elo
    FROM tagged_texts
)
SELECT text_id, duration AS estimated_seconds,
       CASE WHEN duration IS NULL THEN 'unknown' WHEN duration < 29 THEN 'ultrabullet' WHEN duration < 179 THEN 'bullet'
            WHEN duration < 479 THEN 'blitz' WHEN duration < 1499 THEN 'rapid' ELSE 'classical' END AS time_control,
       game_elo,
       CASE WHEN game_elo IS NULL THEN 'unknown' WHEN game_elo < 1200 THEN '<1200' WHEN game_elo < 1600 THEN '1200-1599'
            WHEN game_elo < 2000 THEN '1600-1999' WHEN game_elo < 2400 THEN '2000-2399' ELSE '2400+' END AS rating_band
FROM numbers
