WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), weighed AS (
    SELECT source, sum(size)::BIGINT AS source_size, (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), levels AS (
    -- The words per unit of weight if just the sources that run out sooner than this one are exhausted.
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER sooner - source_size))
           / (sum(weight) OVER () - sum(weight) OVER sooner + weight) AS level
    FROM weighed WINDOW sooner AS (ORDER BY source_size / weight, source)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN weighed ON sized.source IS NOT DISTINCT FROM weighed.source
