-- uses: worklist, review_comment, case_members
WITH lines AS (
    SELECT case_id, unnest(string_split(comment_text, e'\n')) AS line FROM review_comment
), repeating AS (
    SELECT case_id
    FROM lines JOIN worklist USING (case_id)
    WHERE upper(regexp_extract(line, '[A-Za-z\x{C0}-\x{FF}][^\x09-\x0D :;,-]*'))
        = upper(nullif(regexp_extract(process_name, '^[^\x09-\x0D ]*'), ''))
    GROUP BY case_id HAVING count(*) >= 2
)
SELECT case_id,
       CASE WHEN list_has_any(regexp_split_to_array(upper(own_plan), '\W'), ['BLACK', 'ONE'])
            THEN '⚫ BLACK/ONE - PLANO PREMIUM '
            WHEN comment_text ILIKE '%judicial%' THEN '🔴 URGENTE - JUDICIALIZADO'
            WHEN case_id IN (FROM repeating) THEN '🟡 CRÍTICO - REINCIDENTE' END AS profile
FROM review_comment JOIN case_members USING (case_id)
