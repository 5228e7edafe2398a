-- uses: listed_cases, case_deadlines
SELECT if(coalesce(trim(process_name, ' '), '') = '', 'SEM PROCESSO',
          coalesce(card_group, 'SEM MAPEAMENTO')) AS card_group,
       count(*) AS cases,
       count(*) FILTER (sla = 'NO PRAZO') AS on_time,
       count(*) FILTER (sla = 'VENCENDO AMANHA') AS due_tomorrow,
       count(*) FILTER (sla = 'VENCENDO HOJE') AS due_today,
       count(*) FILTER (sla = 'VENCIDO') AS overdue
FROM case_deadlines JOIN listed_cases USING (case_id) LEFT JOIN processes USING (process_id)
GROUP BY ALL
