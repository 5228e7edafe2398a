-- uses: department_queue
SELECT case_id, route_group, route_key,
       row_number() OVER (PARTITION BY route_key ORDER BY case_id) AS queue_pos
FROM department_queue
WHERE route_group IS NOT NULL AND case_id NOT IN (SELECT case_id FROM anchors)
