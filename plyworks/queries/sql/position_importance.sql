WITH RECURSIVE chances AS (
    SELECT origin, target, weight / sum(weight) OVER (PARTITION BY origin) AS chance FROM position_edges
), walk AS (
    SELECT 0 AS step, 'rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq -' AS normalized_fen, 1::DOUBLE AS importance
    UNION ALL
    SELECT step + 1, target, sum(flow)
    FROM (
        SELECT step, target, 0.9 * importance * chance AS flow FROM walk JOIN chances ON origin = normalized_fen
        UNION ALL
        SELECT step, 'rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq -',
               if(normalized_fen IN (SELECT origin FROM chances), 0.1, 1) * importance
        FROM walk
    )
    WHERE step < 20 GROUP BY step, target
)
SELECT normalized_fen, importance FROM walk WHERE step = 20
