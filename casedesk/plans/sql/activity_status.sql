-- uses: listed_cases
SELECT case_id, type_id, agent_id, started_at, work_group,
       if(finished_at::DATE = DATE '1900-01-01', 'ABERTO', 'FECHADO') AS activity_label,
       CASE WHEN c.case_id IS NOT NULL
            THEN if(closed_at::DATE = DATE '1900-01-01', 'ABERTO', 'FECHADO') END AS case_label
FROM wf_activities
LEFT JOIN activity_types USING (type_id)
LEFT JOIN listed_cases c USING (case_id)
