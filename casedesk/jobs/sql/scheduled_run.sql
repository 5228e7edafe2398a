-- anchors: anchors_after_review
-- uses: merge_critical_profile, classify_cases
SELECT a.*, c.phase AS final_phase, case_sla, business_days
FROM merge_critical_profile a LEFT JOIN classify_cases c USING (case_id)
