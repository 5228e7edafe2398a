-- uses: history_steps
SELECT case_id, name_key, max(closed_at) AS last_close FROM history_steps GROUP BY case_id, name_key
