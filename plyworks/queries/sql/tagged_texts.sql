-- The texts that have a tag, with their tags as a map and their ratings as integers.
SELECT *,
       try_cast(regexp_extract(tags['WhiteElo'], '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1) AS INT) AS white_elo,
       try_cast(regexp_extract(tags['BlackElo'], '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1) AS INT) AS black_elo
FROM pgn_texts
JOIN (SELECT text_id, map_from_entries(list((tag_key, tag_value))) AS tags FROM pgn_tags GROUP BY ALL) USING (text_id)
