-- uses: run_signatures
SELECT system_type,
       CAST(row_number() OVER (PARTITION BY system_type ORDER BY count(*) DESC, signature) AS INTEGER) AS place,
       signature,
       count(*) AS runs,
       count(DISTINCT task_name) AS tasks
FROM run_signatures
GROUP BY system_type, signature
QUALIFY place <= 20
