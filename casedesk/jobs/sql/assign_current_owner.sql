-- uses: waiting_cases, current_activity, current_roster, assign_return
SELECT DISTINCT case_id, agent_name AS analyst, route_group, 'RETORNO' AS phase,
       'AGENTE_ATUAL_FLOW' AS origin,
       TIMESTAMP '2026-06-10 14:00:00' AS assigned_at, assigned_at AS updated_at,
       format('Ancoragem do agente atual aberto no workflow: [{}]', agent_name) AS reason
FROM waiting_cases JOIN current_activity USING (case_id) JOIN current_roster USING (route_group)
WHERE analyst_key = upper(trim(agent_name, ' ')) AND analyst_key <> 'NAO INFORMADO'
  AND status IN ('Ativo', 'Pausado')
  AND case_id NOT IN (SELECT case_id FROM assign_return)
