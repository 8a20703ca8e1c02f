SELECT year, sum(n)::BIGINT AS n_edits,
       coalesce(sum(n) FILTER (is_anonymous), 0) / sum(n) AS share_anonymous,
       count(*) FILTER (NOT is_anonymous AND n <= 5) AS n_0_5,
       count(*) FILTER (NOT is_anonymous AND n BETWEEN 6 AND 10) AS n_6_10,
       count(*) FILTER (NOT is_anonymous AND n BETWEEN 11 AND 15) AS n_11_15,
       count(*) FILTER (NOT is_anonymous AND n BETWEEN 16 AND 20) AS n_16_20,
       count(*) FILTER (NOT is_anonymous AND n BETWEEN 21 AND 25) AS n_21_25,
       count(*) FILTER (NOT is_anonymous AND n BETWEEN 26 AND 30) AS n_26_30,
       count(*) FILTER (NOT is_anonymous AND n > 30) AS n_31_plus,
       avg(n) FILTER (NOT is_anonymous) AS avg_edits
FROM (SELECT year, editor, is_anonymous, count(*) AS n FROM timed GROUP BY ALL)
GROUP BY year
