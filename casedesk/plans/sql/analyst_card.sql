-- uses: reported_cases
SELECT nullif(upper(trim(analyst, ' ')), '') AS analyst_key,
       count(*) AS cases,
       count(*) FILTER (sla = 'NO PRAZO') AS on_time,
       count(*) FILTER (sla = 'VENCENDO AMANHA') AS due_tomorrow,
       count(*) FILTER (sla = 'VENCENDO HOJE') AS due_today,
       count(*) FILTER (sla = 'VENCIDO') AS overdue
FROM reported_cases
GROUP BY ALL
