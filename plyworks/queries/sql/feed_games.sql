-- Every parsed text with its players, its start, and whether it is the latest version of its game.
WITH stamped AS (
    SELECT text_id, received_at, tags['White'] AS white, tags['Black'] AS black,
           tags['UTCDate'] || ' ' || tags['UTCTime'] AS stamp
    FROM tagged_texts
)
SELECT *,
       CASE WHEN regexp_full_match(stamp, '\d{4}\.\d\d\.\d\d \d\d:\d\d:\d\d') AND stamp >= '0001'
            THEN try_strptime(stamp, '%Y.%m.%d %H:%M:%S') END AS start,
       row_number() OVER (PARTITION BY corpus_id, game_id ORDER BY received_at DESC, text_id DESC) = 1 AS is_latest,
       count(*) OVER (PARTITION BY corpus_id, game_id) AS deliveries
FROM parse_games JOIN stamped USING (text_id)
