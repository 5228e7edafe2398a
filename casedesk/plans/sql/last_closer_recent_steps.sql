-- uses: history_steps, last_closer
SELECT case_id,
       row_number() OVER (PARTITION BY case_id ORDER BY closed_at DESC) AS recency,
       c.name_key, closed_at
FROM last_closer c JOIN history_steps s USING (case_id)
WHERE upper(trim(s.agent_name, ' ')) = upper(trim(c.agent_name, ' '))
QUALIFY recency <= 3
