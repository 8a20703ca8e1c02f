SELECT 2015 AS year, avg(is_anonymous::INTEGER) AS share_anonymous, 1 - share_anonymous AS share_registered
FROM edits
