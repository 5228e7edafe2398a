-- uses: listed_cases
SELECT case_id,
       CASE WHEN NOT uncancelled THEN 'CANCELADO'
            WHEN is_open THEN 'ABERTO'
            WHEN is_closed THEN 'FECHADO' END AS status,
       nullif(closed_at::DATE, DATE '1900-01-01') AS closed_on,
       CASE WHEN closed_on IS NOT NULL THEN strftime(closed_at, '%H:%M') END AS close_time
FROM listed_cases
