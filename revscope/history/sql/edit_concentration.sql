SELECT year, n_editors, n_edits,
       sum((n_editors + 1 - 2 * place) * n) / (n_editors * n_edits) AS gini,
       sum(n) FILTER (place <= (n_editors + 99) // 100) / n_edits AS top_percent_share,
       min(place) FILTER (2 * so_far >= n_edits) AS n_half
FROM (
    SELECT year, count(*) AS n,
           row_number() OVER busiest_first AS place,
           sum(count(*)) OVER busiest_first AS so_far,
           count(*) OVER (PARTITION BY year) AS n_editors,
           sum(count(*)) OVER (PARTITION BY year)::BIGINT AS n_edits
    FROM timed WHERE NOT is_anonymous GROUP BY year, editor
    WINDOW busiest_first AS (PARTITION BY year ORDER BY count(*) DESC, editor)
)
GROUP BY year, n_editors, n_edits
