-- uses: phase_review, last_closer, case_roster, own_history
WITH flags AS (
    SELECT case_id, analyst,
           case_id IN (SELECT case_id FROM case_roster WHERE of_closer AND status = 'REDISTRIBUIR')
               AS is_redistributed,
           case_id IN (
               SELECT case_id FROM case_roster WHERE any_active GROUP BY case_id, group_key
               HAVING bool_or(of_analyst) AND bool_or(of_closer AND NOT of_analyst)) AS is_shared,
           case_id IN (SELECT case_id FROM own_history) AS is_return
    FROM phase_review
)
SELECT flags.*,
       CASE WHEN is_redistributed THEN '🔄 Redistribuição'
            WHEN is_shared THEN '⚠️ Demanda Compartilhada'
            WHEN is_return THEN '↩️ Retorno'
            ELSE '🆕 Novo' END AS phase,
       CASE WHEN is_redistributed THEN agent_name END AS replaced_analyst
FROM flags LEFT JOIN last_closer USING (case_id)
