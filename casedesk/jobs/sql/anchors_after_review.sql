-- anchors: assign_cases
-- uses: merge_phase_review
SELECT * FROM merge_phase_review
