-- Sweeps over the starts and ends of each case's spans, counting how many are running.
-- uses: described_steps, business_dates
WITH spans AS (
    SELECT case_id,
           date_trunc('second', started_at) AS span_start,
           date_trunc('second', if(is_open, TIMESTAMP '2026-06-10 11:00:00', finished_at))
               AS span_end
    FROM described_steps WHERE in_department AND is_started AND span_end > span_start
), edges AS (
    SELECT case_id, moment, sum(delta) AS delta
    FROM (SELECT case_id, span_start AS moment, 1 AS delta FROM spans
          UNION ALL SELECT case_id, span_end, -1 FROM spans)
    GROUP BY case_id, moment
), covered AS (
    SELECT case_id, moment, lead(moment) OVER sweep AS next_moment,
           sum(delta) OVER sweep AS running, running = delta AS begins_stay
    FROM edges WINDOW sweep AS (PARTITION BY case_id ORDER BY moment) QUALIFY running > 0
), on_business_days AS (
    SELECT case_id,
           sum(date_diff('second', greatest(moment, business_date),
                         least(next_moment, business_date + 1))) AS seconds
    FROM covered JOIN business_dates ON business_date BETWEEN moment::DATE AND next_moment::DATE
    GROUP BY case_id
)
SELECT case_id, count(*) FILTER (begins_stay) AS stays,
       sum(date_diff('second', moment, next_moment))::BIGINT AS total_seconds,
       coalesce(any_value(seconds), 0)::BIGINT AS business_seconds
FROM covered LEFT JOIN on_business_days USING (case_id)
GROUP BY case_id
