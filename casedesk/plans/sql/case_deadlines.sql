-- uses: listed_cases
SELECT case_id, due_at,
       CASE WHEN due_at IS NULL THEN NULL
            WHEN due_at < TIMESTAMP '2026-06-10 11:00:00' THEN 'VENCIDO'
            WHEN due_at::DATE = DATE '2026-06-10' THEN 'VENCENDO HOJE'
            WHEN due_at::DATE = DATE '2026-06-11' THEN 'VENCENDO AMANHA'
            ELSE 'NO PRAZO' END AS sla
FROM listed_cases
WHERE is_open
