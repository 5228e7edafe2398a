-- uses: history_steps
SELECT DISTINCT ON (case_id) case_id, agent_name, name_key, closed_at AS last_close
FROM history_steps
ORDER BY case_id, closed_at DESC, type_id DESC, agent_id DESC
