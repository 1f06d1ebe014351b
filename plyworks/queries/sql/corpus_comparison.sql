WITH coded AS (
    SELECT corpus_id, eco, CASE result WHEN '1-0' THEN 1 WHEN '0-1' THEN 0 ELSE 0.5 END AS score
    FROM games WHERE eco <> ''
), compared AS (
    SELECT own.corpus_id, own.eco, coded.corpus_id = own.corpus_id AS inside, coded.eco = own.eco AS same_code, score
    FROM (SELECT DISTINCT corpus_id, eco FROM coded) AS own, coded
)
SELECT corpus_id, eco, count(*) FILTER (inside AND same_code) AS game_count,
       avg(same_code::INT) FILTER (inside) AS share, avg(same_code::INT) FILTER (NOT inside) AS rest_share,
       share / nullif(rest_share, 0) AS lift,
       avg(score) FILTER (inside AND same_code) AS white_score,
       avg(score) FILTER (NOT inside AND same_code) AS rest_white_score
FROM compared GROUP BY corpus_id, eco
