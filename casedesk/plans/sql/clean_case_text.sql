-- uses: listed_cases
SELECT case_id,
       coalesce(opening_text, '')
           .regexp_replace('<[^>]*>', ' ', 'g')
           .regexp_replace('[^A-Za-z0-9\x{C0}-\x{FF}\x09-\x0D ]', ' ', 'g')
           .trim(' ')
           .regexp_replace('[\x09-\x0D ]+', ' ', 'g') AS clean_text
FROM listed_cases
