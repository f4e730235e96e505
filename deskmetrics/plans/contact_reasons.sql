-- Share of each week's tickets that name a subject word, the week before, and the word's median handling time.
WITH r AS (
    SELECT CAST(date_trunc('week', request_time) AS DATE) AS week, lower(subject) AS s,
           date_diff('microsecond', start_time, finish_time) / 60000000.0::DOUBLE AS handling
    FROM tickets WHERE subject IS NOT NULL AND request_time IS NOT NULL),
named AS (
    SELECT week, unnest(list_distinct(regexp_extract_all(s, '\p{L}[\p{L}\p{M}]*(?:''\p{L}[\p{L}\p{M}]*)*'))) AS word, handling
    FROM r),
weeks AS (SELECT week, COUNT(*) AS n FROM r GROUP BY week),
words AS (SELECT week, word, COUNT(*) AS n, quantile_cont(handling, 0.5) AS med FROM named GROUP BY week, word)
SELECT w.week, w.word, w.n AS tickets,
       CAST(100 * w.n AS DOUBLE) / t.n AS share_pct,
       CASE WHEN before.n IS NOT NULL THEN CAST(100 * COALESCE(p.n, 0) AS DOUBLE) / before.n END AS previous_share_pct,
       w.med AS med_handling
FROM words w
JOIN weeks t ON t.week = w.week
LEFT JOIN weeks before ON before.week = w.week - 7
LEFT JOIN words p ON p.week = w.week - 7 AND p.word = w.word
