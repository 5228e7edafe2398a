-- uses: case_ages
WITH closed AS (
    SELECT strftime(closed_at, '%Y-%m') AS in_month,
           coalesce(card_group, 'SEM MAPEAMENTO') AS in_group,
           closed_at <= due_at AS in_time, age
    FROM case_ages LEFT JOIN processes USING (process_id)
    WHERE is_closed AND due_at::DATE <> DATE '1900-01-01'
)
SELECT CASE grouping(in_month, in_group) WHEN 0 THEN 'GROUP' WHEN 1 THEN 'MONTH' ELSE 'ALL' END
           AS grain,
       coalesce(in_month, 'TOTAL') AS closed_month,
       coalesce(in_group, 'TOTAL') AS card_group,
       count(*) AS cases,
       count(*) FILTER (in_time) AS on_time,
       avg(in_time::INTEGER) AS on_time_share,
       avg(age) AS mean_business_days
FROM closed GROUP BY ROLLUP (in_month, in_group) HAVING count(*) > 0
