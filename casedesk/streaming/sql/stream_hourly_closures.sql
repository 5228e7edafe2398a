-- uses: described_steps
SELECT date_trunc('hour', finished_at) AS hour_start,
       coalesce(work_group, 'SEM GRUPO') AS work_group,
       count(*) AS closures,
       count(*) FILTER (finished_at > due_at) AS late_steps
FROM (SELECT DISTINCT * FROM described_steps WHERE is_finished)
GROUP BY ALL
