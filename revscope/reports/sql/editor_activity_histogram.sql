SELECT count(*) FILTER (n <= 5) AS n_0_5,
       count(*) FILTER (n BETWEEN 6 AND 10) AS n_6_10,
       count(*) FILTER (n BETWEEN 11 AND 15) AS n_11_15,
       count(*) FILTER (n BETWEEN 16 AND 20) AS n_16_20,
       count(*) FILTER (n BETWEEN 21 AND 25) AS n_21_25,
       count(*) FILTER (n BETWEEN 26 AND 30) AS n_26_30,
       count(*) FILTER (n > 30) AS n_31_plus
FROM (SELECT count(*) AS n FROM edits WHERE NOT is_anonymous GROUP BY editor)
