-- uses: phase_review, case_roster
SELECT case_id, analyst,
       CASE WHEN bool_or(r.status = 'REDISTRIBUIR') THEN 'REDISTRIBUIR'
            WHEN bool_or(r.status = 'ATIVO') THEN 'ATIVO'
            ELSE min(r.status) END AS status,
       count(*) FILTER (r.status = 'REDISTRIBUIR') > 0 AS withheld
FROM phase_review LEFT JOIN (FROM case_roster WHERE of_analyst) r USING (case_id)
GROUP BY case_id, analyst
