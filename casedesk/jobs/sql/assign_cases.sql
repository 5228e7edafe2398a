-- uses: anchors_after_dealing, redistribute_cases
SELECT * FROM anchors_after_dealing ANTI JOIN redistribute_cases USING (case_id)
UNION ALL BY NAME
SELECT m.* EXCLUDE (old_analyst), profile
FROM redistribute_cases m JOIN anchors_after_dealing USING (case_id)
