-- uses: listed_cases, business_dates
WITH lives AS (
    SELECT coalesce(process_id, 'SEM PROCESSO') AS process_id, opened_at::DATE AS opened_on, due_at,
           least(nullif(closed_at::DATE, DATE '1900-01-01'),
                 nullif(cancelled_at::DATE, DATE '1900-01-01'),
                 DATE '2026-06-10') AS ended_on
    FROM listed_cases
    WHERE opened_on <> DATE '1900-01-01' AND closed_at IS NOT NULL AND cancelled_at IS NOT NULL
), case_days AS (
    SELECT *,
           unnest(range(greatest(opened_on, DATE '2024-01-01'), ended_on, INTERVAL 1 DAY))::DATE
               AS on_date
    FROM lives
), ages AS (
    SELECT opened_on, on_date, count(business_date) AS age
    FROM (SELECT DISTINCT opened_on, on_date FROM case_days)
    LEFT JOIN business_dates ON business_date >= opened_on AND business_date < on_date
    GROUP BY opened_on, on_date
)
SELECT on_date, process_id, count(*) AS pending,
       count(*) FILTER (due_at::DATE <= on_date) AS overdue,
       count(*) FILTER (age > 5) AS backlog
FROM case_days JOIN ages USING (opened_on, on_date)
GROUP BY on_date, process_id
