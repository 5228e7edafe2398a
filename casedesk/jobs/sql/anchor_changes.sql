-- uses: scheduled_run
SELECT case_id,
       if(o.case_id IS NULL, 'INSERT', 'UPDATE') AS change_kind,
       CASE WHEN o.case_id IS NOT NULL THEN concat_ws(',',
           CASE WHEN o.analyst IS DISTINCT FROM n.analyst THEN 'analyst' END,
           CASE WHEN o.route_group IS DISTINCT FROM n.route_group THEN 'route_group' END,
           CASE WHEN o.phase IS DISTINCT FROM n.phase THEN 'phase' END,
           CASE WHEN o.origin IS DISTINCT FROM n.origin THEN 'origin' END,
           CASE WHEN o.reason IS DISTINCT FROM n.reason THEN 'reason' END,
           CASE WHEN o.profile IS DISTINCT FROM n.profile THEN 'profile' END)
       END AS changed_columns,
       o.analyst AS old_analyst, o.phase AS old_phase,
       n.analyst AS new_analyst, n.phase AS new_phase, n.origin AS new_origin
FROM scheduled_run n LEFT JOIN anchors o USING (case_id)
WHERE changed_columns IS DISTINCT FROM ''
