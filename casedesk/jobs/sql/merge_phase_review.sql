-- uses: phase_review, focal_override
SELECT case_id,
       if(f.case_id IS NULL, a.analyst, f.analyst) AS analyst,
       route_group,
       if(r.case_id IS NULL, a.phase, r.phase) AS phase,
       if(f.case_id IS NULL, a.origin, 'FOCAL_DIRECIONAMENTO') AS origin,
       assigned_at,
       if(r.case_id IS NULL, a.updated_at, TIMESTAMP '2026-06-10 14:00:00') AS updated_at,
       if(f.case_id IS NULL, a.reason, f.review_note) AS reason,
       profile
FROM anchors a
LEFT JOIN phase_review r USING (case_id)
LEFT JOIN (FROM focal_override SEMI JOIN phase_review USING (case_id)) f USING (case_id)
