-- uses: case_ages
WITH steps AS (
    SELECT process_id, age, count(*) AS closures
    FROM case_ages WHERE is_closed AND process_id IS NOT NULL GROUP BY process_id, age
), risks AS (
    SELECT process_id, age,
           (SELECT count(*) FROM case_ages c WHERE c.process_id = s.process_id AND c.age >= s.age)
               AS at_risk,
           closures
    FROM steps s
)
SELECT *, product(1 - closures / at_risk) OVER (PARTITION BY process_id ORDER BY age) AS still_open
FROM risks
