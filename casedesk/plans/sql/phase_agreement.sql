-- uses: phase_review, phase_precedence
SELECT CASE upper(trim(r.phase, ' '))
           WHEN 'REDISTRIBUICAO' THEN '🔄 Redistribuição'
           WHEN 'RETORNO' THEN '↩️ Retorno'
           WHEN 'NOVO' THEN '🆕 Novo'
           ELSE r.phase END AS anchor_phase,
       p.phase AS classified_phase,
       count(*) AS cases
FROM phase_review r JOIN phase_precedence p USING (case_id)
GROUP BY ALL
