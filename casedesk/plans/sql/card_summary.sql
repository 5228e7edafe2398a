-- uses: reported_cases
WITH figures AS (
    SELECT coalesce(r.card_group, 'TOTAL') AS card_group,
           grouping(r.card_group) = 1 AS is_total,
           count(*) AS cases,
           count(*) FILTER (sla = 'NO PRAZO') AS on_time,
           count(*) FILTER (sla = 'VENCENDO AMANHA') AS due_tomorrow,
           count(*) FILTER (sla = 'VENCENDO HOJE') AS due_today,
           count(*) FILTER (sla = 'VENCIDO') AS overdue
    FROM reported_cases r GROUP BY ROLLUP (r.card_group)
)
SELECT card_group, is_total,
       row_number() OVER (
           ORDER BY is_total,
                    list_position(
                        ['OUVIDORIA', 'NIP', 'DEMAIS PROCESSOS', 'SEM MAPEAMENTO'], card_group),
                    cases DESC, card_group) AS card_pos,
       cases, on_time, due_tomorrow, due_today, overdue
FROM figures
