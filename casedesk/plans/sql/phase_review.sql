-- uses: worklist, keyed_anchors, described_steps, focal_override
WITH facts AS (
    SELECT case_id, a.analyst, f.analyst AS focal, f.review_note AS focal_note,
           coalesce(a.phase, 'NOVO') AS old_phase,
           upper(trim(coalesce(agent_name, ''), ' ')) = coalesce(analyst_key, '') AS holds_step,
           EXISTS (
               FROM described_steps s
               WHERE s.case_id = w.case_id AND s.is_finished AND s.is_work AND s.in_department
                 AND upper(trim(s.agent_name, ' ')) = a.analyst_key) AS own_history
    FROM worklist w JOIN keyed_anchors a USING (case_id) LEFT JOIN focal_override f USING (case_id)
)
SELECT case_id, coalesce(focal, facts.analyst) AS analyst, own_history,
       CASE WHEN focal IS NOT NULL THEN 'NOVO'
            WHEN old_phase = 'REDISTRIBUICAO' THEN old_phase
            WHEN own_history OR holds_step THEN 'RETORNO'
            ELSE old_phase END AS phase,
       CASE WHEN focal IS NOT NULL THEN focal_note
            WHEN facts.analyst IS NOT NULL AND phase <> old_phase
            THEN 'FASE_REVISADA: ' || old_phase || ' -> ' || phase END AS review_note
FROM facts
