-- uses: route_cases, current_roster
WITH teams AS (
    SELECT route_group, list_sort(list(DISTINCT analyst)) AS members
    FROM current_roster WHERE status = 'Ativo' AND analyst IS NOT NULL GROUP BY route_group
), queued AS (
    SELECT *, row_number() OVER (PARTITION BY route_group ORDER BY case_id) AS queue_pos
    FROM route_cases
)
SELECT case_id, route_group, queue_pos, members[(queue_pos - 1) % len(members) + 1] AS analyst
FROM queued LEFT JOIN teams USING (route_group)
