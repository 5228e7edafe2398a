-- anchors: anchors_after_dealing
-- uses: department_queue, keyed_anchors, current_roster, analyst_load
WITH candidates AS (
    SELECT a.*, q.route_group AS new_group,
           row_number() OVER (PARTITION BY route_key ORDER BY case_id) AS turn
    FROM keyed_anchors a
    JOIN department_queue q USING (case_id, route_key)
    SEMI JOIN (FROM current_roster WHERE status = 'Redistribuir') USING (route_key, analyst_key)
), teams AS (
    SELECT route_key, list(analyst_key ORDER BY open_load, analyst_key) AS members
    FROM analyst_load GROUP BY route_key
)
SELECT case_id, members[(turn - 1) % len(members) + 1] AS analyst, new_group AS route_group,
       'REDISTRIBUICAO' AS phase, 'RR_SAFE' AS origin,
       assigned_at, TIMESTAMP '2026-06-10 14:00:00' AS updated_at,
       format('Redistribuição segura: analista atual [{}] marcado como Redistribuir na DNA; '
                  || 'fase atual WA = [{}]; origem atual WA = [{}]; grupo âncora = [{}]',
              analyst_key, c.phase, coalesce(c.origin, 'NULL'), c.route_group) AS reason,
       analyst_key AS old_analyst
FROM candidates c JOIN teams USING (route_key)
WHERE members[(turn - 1) % len(members) + 1] <> analyst_key
