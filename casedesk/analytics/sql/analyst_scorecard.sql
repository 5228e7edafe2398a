-- uses: history_steps
WITH steps AS (
    SELECT DISTINCT *,
           CASE WHEN is_started AND started_at <= finished_at
                THEN epoch(finished_at - started_at) / 3600 END AS hours
    FROM history_steps WHERE is_finished
)
SELECT name_key, strftime(finished_at, '%Y-%m') AS finish_month, count(*) AS steps_done,
       count(DISTINCT case_id) AS cases, count(*) FILTER (finished_at > due_at) AS late_steps,
       avg(hours) AS mean_hours, median(hours) AS median_hours
FROM steps GROUP BY name_key, finish_month
