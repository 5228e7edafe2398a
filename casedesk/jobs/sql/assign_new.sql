-- anchors: anchors_after_owner_stage
-- uses: waiting_cases, analyst_load
WITH rounded AS (
    SELECT *, (200 * sum(open_load) OVER (PARTITION BY route_key) + seats) // (2 * seats) AS cents
    FROM analyst_load
)
SELECT case_id, analyst, route_group, 'NOVO' AS phase, 'RR_LEASTLOAD_NORM' AS origin,
       TIMESTAMP '2026-06-10 14:00:00' AS assigned_at, assigned_at AS updated_at,
       CASE WHEN open_load < mean_load THEN
           'Recebeu a mais em NOVO por menor carga: tinha ' || open_load
               || ' vs média ' || cents / 100
       END AS reason
FROM waiting_cases JOIN rounded USING (route_key)
WHERE seat_pos = (queue_pos - 1) % seats + 1
