-- uses: listed_cases, business_dates
WITH aged AS (
    SELECT case_id,
           (SELECT count(*) FROM business_dates
            WHERE business_date >= opened_at::DATE AND business_date < DATE '2026-06-10')
               AS business_days
    FROM listed_cases WHERE is_open
)
SELECT *,
       if(business_days > 5, 'BACKLOG', 'NO PRAZO') AS backlog,
       (SELECT max(updated_at) FROM wf_activities a WHERE a.case_id = aged.case_id) AS last_update
FROM aged
