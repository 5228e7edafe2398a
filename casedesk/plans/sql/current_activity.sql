-- uses: described_steps
SELECT DISTINCT ON (case_id) case_id, type_id, agent_id, started_at, work_group, agent_name
FROM described_steps
WHERE is_open AND work_group IS NOT NULL
ORDER BY case_id, started_at DESC, type_id DESC, agent_id DESC
