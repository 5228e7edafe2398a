-- uses: listed_cases, described_steps
WITH first_names AS (
    SELECT case_id,
           CASE WHEN count(process_name) = count(*) THEN min(process_name) END AS process_name
    FROM described_steps WHERE in_department GROUP BY case_id
), routed AS (
    SELECT case_id,
           CASE WHEN process_name IN (SELECT process_name FROM processes WHERE own_route)
                THEN process_name ELSE complement_name END AS route_group
    FROM listed_cases JOIN first_names USING (case_id) LEFT JOIN complements USING (complement_id)
)
SELECT *,
       translate(upper(trim(route_group, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC')
           AS route_key
FROM routed
