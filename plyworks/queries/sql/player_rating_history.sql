WITH days AS (
    SELECT text_id, coalesce(translate(
        regexp_extract(coalesce(tags['UTCDate'], tags['Date']), '^[0-9]{4}[./-][0-9]{2}[./-][0-9]{2}$'), './', '--'
    ), '') AS day
    FROM tagged_texts
)
SELECT player, time_control, year_month, count(*) AS game_count,
       first(elo ORDER BY day, start NULLS FIRST, text_id) AS first_elo,
       last(elo ORDER BY day, start NULLS FIRST, text_id) AS last_elo,
       max(elo) AS peak_elo,
       if(year_month = 'unknown', NULL,
          last_elo::BIGINT - lag(last_elo) OVER (PARTITION BY player, time_control ORDER BY year_month)) AS change
FROM feed_seats JOIN days USING (text_id) WHERE is_latest AND elo IS NOT NULL
GROUP BY player, time_control, year_month
