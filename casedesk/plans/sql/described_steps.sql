-- Every activity row with its type, process, agent and state.
SELECT a.*, t.work_group, t.process_id, p.process_name, p.in_scope, p.card_group, g.agent_name,
       t.type_id IS NOT NULL AS known_type,
       g.agent_id IS NOT NULL AS known_agent,
       a.finished_at::DATE = DATE '1900-01-01' AS is_open,
       a.finished_at::DATE <> DATE '1900-01-01' AS is_finished,
       a.started_at::DATE <> DATE '1900-01-01' AS is_started,
       a.description <> 'ABERTURA' AS is_work,
       t.work_group = 'GESTÃO DE REDE NACIONAL' AS in_department
FROM wf_activities a
LEFT JOIN activity_types t ON t.type_id = a.type_id
LEFT JOIN processes p ON p.process_id = t.process_id
LEFT JOIN agents g ON g.agent_id = a.agent_id
