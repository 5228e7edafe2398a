-- uses: described_steps
SELECT case_id, type_id, agent_id, started_at,
       DATE '2026-06-10' - due_at::DATE AS days_past_due,
       CASE WHEN due_at IS NULL OR finished_at IS NULL THEN NULL
            WHEN is_finished THEN if(finished_at::DATE <= due_at::DATE, 'NO PRAZO', 'VENCIDO')
            WHEN days_past_due > 0 THEN 'VENCIDO'
            WHEN days_past_due = 0 THEN 'VENCENDO HOJE'
            WHEN days_past_due = -1 THEN 'VENCENDO AMANHA'
            ELSE 'NO PRAZO' END AS sla,
       started_at::DATE + CASE isodow(started_at::DATE + 4) WHEN 6 THEN 5 WHEN 7 THEN 6 ELSE 4 END
           AS customer_limit,
       CASE WHEN is_finished THEN finished_at::DATE END AS finished_on,
       CASE WHEN is_finished THEN strftime(finished_at, '%H:%M') END AS finish_time
FROM described_steps
