-- uses: described_steps
WITH handoffs AS (
    SELECT case_id, started_at, type_id, work_group AS from_group,
           lead(work_group) OVER steps AS to_group,
           epoch(lead(started_at) OVER steps - started_at) / 3600 AS hours
    FROM described_steps WHERE is_started AND work_group IS NOT NULL
    WINDOW steps AS (PARTITION BY case_id ORDER BY started_at, type_id)
    QUALIFY to_group <> from_group
), followed AS (
    SELECT *, lead(to_group) OVER (PARTITION BY case_id ORDER BY started_at, type_id) AS then_to
    FROM handoffs
)
SELECT from_group, to_group, count(*) AS handoffs, count(DISTINCT case_id) AS cases,
       count(*) FILTER (then_to = from_group) AS bounces, avg(hours) AS mean_hours
FROM followed GROUP BY from_group, to_group
