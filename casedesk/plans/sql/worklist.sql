-- The worklist with the further columns that later statements need.
-- uses: listed_cases, described_steps
SELECT DISTINCT ON (case_id)
       case_id, s.process_id, process_name, complement_name, customer_code, customer_name,
       opened_at, c.due_at, agent_id, agent_name, description, started_at,
       s.due_at AS activity_due_at, updated_at,
       complement_id, customer_key, closing_note, card_group
FROM listed_cases c
JOIN described_steps s USING (case_id)
LEFT JOIN complements USING (complement_id)
WHERE c.is_open AND s.is_open AND in_department AND in_scope
  AND case_id IN (SELECT case_id FROM anchors)
ORDER BY case_id, process_name NULLS FIRST, started_at DESC, type_id DESC, agent_id DESC,
         s.due_at DESC, updated_at DESC, description DESC, closing_note DESC
