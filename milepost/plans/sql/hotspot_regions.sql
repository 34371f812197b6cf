WITH RECURSIVE dense AS MATERIALIZED (
    SELECT [floor(x * 100)::INTEGER, floor(y * 100)::INTEGER] AS cell, count(*) AS size
    FROM stored_rows
    WHERE has_position
    GROUP BY cell
    HAVING count(*) >= 5
),
touching AS MATERIALIZED (
    SELECT a.cell AS member, b.cell AS neighbour, b.size
    FROM dense a
    JOIN dense b ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
),
reached AS (
    SELECT cell, size AS violations, cell AS member, size FROM dense
    UNION
    SELECT cell, violations, neighbour, touching.size FROM reached JOIN touching USING (member)
)
SELECT cell[1] AS cell_x, cell[2] AS cell_y, violations,
       min(member)[1] AS region_x, min(member)[2] AS region_y,
       count(*) AS region_cells, sum(size)::BIGINT AS region_violations
FROM reached
GROUP BY cell, violations
