WITH codes AS (SELECT redcap_id AS code, count(*) AS n FROM participant WHERE redcap_id IS NOT NULL GROUP BY redcap_id)
SELECT a.code AS code_a, b.code AS code_b, a.n AS rows_a, b.n AS rows_b
FROM codes a JOIN codes b ON a.code < b.code AND damerau_levenshtein(a.code, b.code) = 1
