-- uses: listed_cases, described_steps
SELECT DISTINCT case_id, type_id, finished_at,
       (epoch_us(finished_at) - epoch_us(c.due_at)) // 1000000 AS late_seconds,
       work_group
FROM listed_cases c JOIN described_steps USING (case_id)
WHERE uncancelled AND is_finished AND c.due_at::DATE <> DATE '1900-01-01' AND c.due_at < finished_at
