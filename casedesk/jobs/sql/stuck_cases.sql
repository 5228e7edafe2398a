-- anchors: assign_cases
-- uses: department_queue, keyed_anchors, current_roster, case_deadlines, business_days_open
WITH causes AS (
    SELECT case_id,
           CASE WHEN count(a.case_id) = 0 THEN if(q.route_group IS NULL, 'NO_ROUTE', 'NO_SEAT')
                WHEN count(r.loaded_on) = 0 THEN 'OFF_ROSTER'
                WHEN bool_or(r.status = 'Redistribuir') THEN 'NOT_MOVED' END AS cause,
           q.route_group, a.analyst
    FROM department_queue q
    LEFT JOIN keyed_anchors a USING (case_id)
    LEFT JOIN current_roster r ON r.route_key = a.route_key AND r.analyst_key = a.analyst_key
    GROUP BY case_id, q.route_group, a.analyst
)
SELECT causes.*, sla, business_days
FROM causes JOIN case_deadlines USING (case_id) JOIN business_days_open USING (case_id)
WHERE cause IS NOT NULL
