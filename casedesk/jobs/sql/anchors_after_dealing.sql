-- uses: anchors_after_owner_stage, assign_new
SELECT * FROM anchors_after_owner_stage UNION ALL BY NAME SELECT * FROM assign_new
