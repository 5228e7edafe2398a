-- uses: waiting_cases, last_finisher, current_roster
SELECT DISTINCT case_id, analyst, route_group, 'RETORNO' AS phase, 'RETORNO_DIRECT' AS origin,
       TIMESTAMP '2026-06-10 14:00:00' AS assigned_at, assigned_at AS updated_at,
       NULL::VARCHAR AS reason
FROM waiting_cases JOIN last_finisher USING (case_id) JOIN current_roster USING (route_group)
WHERE analyst = agent_name AND status IN ('Ativo', 'Pausado')
