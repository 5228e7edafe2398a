-- uses: listed_cases, described_steps
WITH step_faults AS (
    SELECT count(*) AS all_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wf_activities))
               AS activity_copy,
           count(*) FILTER (c.case_id IS NULL) AS activity_without_case,
           count(*) FILTER (NOT known_type) AS activity_without_type,
           count(*) FILTER (agent_id IS NOT NULL AND NOT known_agent) AS activity_without_agent,
           count(*) FILTER (is_finished AND finished_at < started_at) AS activity_ends_early,
           count(*) FILTER (s.is_open AND (closed_at::DATE <> DATE '1900-01-01' OR NOT uncancelled))
               AS activity_left_open
    FROM described_steps s LEFT JOIN listed_cases c USING (case_id)
)
SELECT check_name, all_rows, bad_rows
FROM (UNPIVOT step_faults ON COLUMNS('activity_.*') INTO NAME check_name VALUE bad_rows)
UNION ALL
SELECT 'case_copy', count(*), count(*) - (SELECT count(*) FROM listed_cases) FROM wf_cases
UNION ALL
SELECT 'case_without_member', count(*),
       count(customer_code) FILTER (customer_code NOT IN (SELECT customer_code FROM beneficiaries))
FROM wf_cases
UNION ALL
SELECT 'anchor_without_case', count(*),
       count(*) FILTER (case_id NOT IN (SELECT case_id FROM wf_cases))
FROM anchors
UNION ALL
SELECT 'field_without_case', count(*),
       count(*) FILTER (case_id NOT IN (SELECT case_id FROM wf_cases))
FROM case_fields
