WITH RECURSIVE nodes AS (
    SELECT ply AS depth, line, parent_line, san, count(*) AS game_count,
           sum(least(1000, greatest(-1000, eval_cp)))::DOUBLE / count(*) AS own_cp
    FROM book_lines WHERE ply <= 12 AND eval_cp IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
), padded AS (
    -- A blank row at every depth keeps the recursion going through levels that have no node.
    SELECT * FROM nodes UNION ALL BY NAME SELECT unnest(range(1, 14))::INT AS depth
), valued AS (
    SELECT *, own_cp AS value_cp, NULL::VARCHAR AS best_san FROM padded WHERE depth = 13
    UNION ALL
    SELECT node.*, coalesce(child.value_cp, node.own_cp), child.san
    FROM padded AS node LEFT JOIN valued AS child ON child.parent_line = node.line
    WHERE node.depth = (SELECT min(depth) - 1 FROM valued)
    QUALIFY row_number() OVER (
        PARTITION BY node.line ORDER BY if(node.depth % 2 = 0, -1, 1) * child.value_cp, child.san
    ) = 1
)
SELECT depth, line, game_count, own_cp, value_cp, best_san FROM valued WHERE line IS NOT NULL
