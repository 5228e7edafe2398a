-- uses: described_steps
SELECT DISTINCT ON (case_id) case_id, finished_at, agent_id, agent_name
FROM described_steps s
WHERE known_type AND known_agent
  AND finished_at = (
      SELECT max(o.finished_at) FROM described_steps o
      WHERE o.case_id = s.case_id AND o.is_finished AND o.is_work AND o.in_department)
ORDER BY case_id, type_id DESC, agent_id DESC
