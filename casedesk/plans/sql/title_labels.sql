-- The label of every reason and process name.
SELECT typed,
       string_split(lower(trim(typed, ' ')), ' ')
           .list_transform(lambda word: upper(substr(word, 1, 1)) || substr(word, 2))
           .list_transform(lambda word: if(
               regexp_matches(word, '^(Nip|Gih)($|[^\p{L}\p{Nd}_])'),
               upper(substr(word, 1, 3)) || substr(word, 4),
               word))
           .array_to_string(' ') AS label
FROM (SELECT reason AS typed FROM crm_requests UNION SELECT process_name FROM processes)
WHERE typed IS NOT NULL
