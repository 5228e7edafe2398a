-- For each worklist case, the roster entries of its two groups, and whose they are.
-- uses: worklist, phase_review, last_closer, roster_status
WITH case_groups AS (
    SELECT case_id, upper(trim(process_name, ' ')) AS group_key FROM worklist
    UNION SELECT case_id, upper(trim(complement_name, ' ')) FROM worklist
)
SELECT case_id, group_key, status, any_active,
       r.name_key = translate(upper(trim(analyst, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC')
           AS of_analyst,
       r.name_key = c.name_key AS of_closer
FROM case_groups
JOIN roster_status r USING (group_key)
JOIN phase_review USING (case_id)
LEFT JOIN last_closer c USING (case_id)
