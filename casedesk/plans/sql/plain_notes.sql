-- Each distinct closing note with its cleaned form.
SELECT closing_note,
       nullif(closing_note, 'NAO INFORMADO')
           .replace('<P>', '').replace('<BR>', '').replace('</P>', ' ').replace('<P>', ' ')
           .replace('&GT;', '').replace('&NBSP;', '')
           .replace('</U>;', '').replace('</U>', '').replace('<U>', '')
           .replace('>', '').replace('<B', '').replace('</B', '')
           .replace('<!STARTFRAGMENT', '').replace('<!ENDFRAGMENT', '') AS note
FROM (SELECT DISTINCT closing_note FROM wf_activities)
