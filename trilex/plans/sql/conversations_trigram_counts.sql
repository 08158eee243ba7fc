WITH tok AS (SELECT regexp_extract_all(text, '[^ \t\r\n]+') AS t FROM conversations WHERE text IS NOT NULL),
pos AS (SELECT unnest(t[1:len(t)-2]) AS w1, unnest(t[2:len(t)-1]) AS w2, unnest(t[3:len(t)]) AS w3 FROM tok WHERE len(t) >= 3),
tri AS (SELECT w1, w2, w3, CAST(count(*) AS BIGINT) AS n3 FROM pos GROUP BY 1, 2, 3)
SELECT * FROM tri
