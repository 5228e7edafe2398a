-- uses: described_steps, current_activity
WITH latest AS (
    SELECT case_id,
           max(finished_at) FILTER (is_finished) AS last_finished_at,
           max(updated_at) AS last_update
    FROM described_steps GROUP BY case_id
)
SELECT case_id, type_id, agent_id, started_at, work_group, last_finished_at, last_update
FROM latest LEFT JOIN current_activity USING (case_id)
