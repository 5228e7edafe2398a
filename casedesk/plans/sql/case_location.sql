-- uses: listed_cases, form_locations
SELECT c.case_id, state_code, city
FROM listed_cases c
JOIN form_locations l ON l.case_id = c.case_id AND l.process_id IS NOT DISTINCT FROM c.process_id
