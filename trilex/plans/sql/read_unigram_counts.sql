WITH ufields AS (SELECT string_split(line, chr(9)) AS fld FROM saved_unigrams WHERE starts_with(part_file, 'unigrams')),
utyped AS (SELECT fld[1] AS word,
  CASE WHEN regexp_full_match(fld[2], '[-+]?[0-9]+') THEN TRY_CAST(fld[2] AS BIGINT) END AS n FROM ufields),
suni AS (SELECT word, n FROM utyped WHERE word <> '*'),
stotal AS (SELECT n AS c0 FROM utyped WHERE word = '*')
SELECT word, n FROM suni
