-- The history of each worklist case's own analyst on it.
-- uses: phase_review, analyst_history
SELECT case_id, last_close
FROM phase_review JOIN analyst_history USING (case_id)
WHERE name_key = translate(upper(trim(analyst, ' ')), 'ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ', 'AAAAEEEIIIOOOOUUUC')
