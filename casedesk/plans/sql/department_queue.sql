-- The open cases whose current step is the department's.
-- uses: listed_cases, current_activity, route_cases
SELECT case_id, route_group, route_key, agent_name
FROM listed_cases JOIN current_activity USING (case_id) LEFT JOIN route_cases USING (case_id)
WHERE is_open AND work_group = 'GESTÃO DE REDE NACIONAL'
