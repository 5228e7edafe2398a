-- A status lasts until the first later load that does not repeat it.
-- uses: status_per_load
WITH breaks AS (
    SELECT p.group_key, p.name_key, p.status, l.loaded_on
    FROM (SELECT DISTINCT group_key, name_key, status FROM status_per_load) p,
         (SELECT DISTINCT loaded_on FROM roster) l
    EXCEPT SELECT group_key, name_key, status, loaded_on FROM status_per_load
), ends AS (
    SELECT *,
           (SELECT min(b.loaded_on) FROM breaks b
            WHERE b.group_key = s.group_key AND b.name_key = s.name_key
              AND b.status IS NOT DISTINCT FROM s.status AND b.loaded_on > s.loaded_on) AS valid_to
    FROM status_per_load s
)
SELECT group_key, name_key, min(loaded_on) AS valid_from, valid_to, status, count(*) AS loads
FROM ends GROUP BY group_key, name_key, valid_to, status
