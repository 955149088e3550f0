WITH p AS (
  SELECT *, regexp_extract_all(query, '--[^\n]*|/\*(?s:.*?)(?:\*/|\z)|''[^'']*(?:''|\z)|[0-9]+(?:\.[0-9]+)?|[A-Za-z_][A-Za-z0-9_]*|[^A-Za-z0-9_''/-]+|[/-]') AS parts
  FROM query_log WHERE type <> 'QueryStart'),
k AS (SELECT *, parts[1:coalesce(nullif(list_position(list_transform(parts, lambda x: upper(x)), 'VALUES'), 0), len(parts))] AS kept FROM p),
s AS (
  SELECT *, type = 'QueryFinish' AS done, trim(regexp_replace(array_to_string(list_transform(kept, lambda x:
    CASE WHEN x LIKE '--%' OR x LIKE '/*%' THEN ' ' WHEN x[1] IN ('''', '0', '1', '2', '3', '4', '5', '6', '7', '8', '9') THEN '?' ELSE x END), ''), '[ \t\r\n]+', ' ', 'g')) AS shape
  FROM k)
SELECT shape, count(*) AS runs, count(*) FILTER (NOT done) AS failures, quantile_disc(query_duration_ms, 0.5) FILTER (done) AS median_ms,
       quantile_disc(query_duration_ms, 0.95) FILTER (done) AS p95_ms, count(*) FILTER (done AND query_duration_ms >= 1000) AS slow_runs,
       coalesce(sum(read_rows) FILTER (done), 0) AS read_rows
FROM s GROUP BY shape
