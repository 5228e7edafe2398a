-- uses: plain_notes
SELECT case_id, type_id, started_at, note
FROM wf_activities LEFT JOIN plain_notes USING (closing_note)
