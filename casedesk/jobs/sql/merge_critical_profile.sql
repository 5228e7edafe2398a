-- uses: reported_cases, critical_profile
SELECT a.* REPLACE (if(r.case_id IS NULL, a.profile, c.profile) AS profile)
FROM anchors a
LEFT JOIN reported_cases r USING (case_id)
LEFT JOIN critical_profile c USING (case_id)
