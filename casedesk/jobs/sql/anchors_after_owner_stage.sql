-- uses: assign_return, assign_current_owner
SELECT * FROM anchors
UNION ALL BY NAME SELECT * FROM assign_return
UNION ALL BY NAME SELECT * FROM assign_current_owner
