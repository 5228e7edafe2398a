-- uses: listed_cases, described_steps
SELECT DISTINCT ON (case_id) case_id, finished_at, work_group,
       CASE WHEN work_group IS NULL THEN ''
            WHEN contains(work_group, 'GESTÃO DE REDE NACIONAL')
            THEN 'SIM - GESTAO DE REDE NACIONAL'
            ELSE 'NÃO - ' || work_group END AS blame
FROM listed_cases c JOIN described_steps USING (case_id)
WHERE uncancelled AND opened_at >= DATE '2025-01-01' AND c.due_at < DATE '2026-06-10'
  AND is_finished AND finished_at::DATE > c.due_at::DATE
  AND (contains(process_name, 'OUVIDORIA') OR contains(process_name, 'NIP'))
ORDER BY case_id, finished_at, type_id
