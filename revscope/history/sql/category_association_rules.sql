WITH total AS (
    SELECT count(DISTINCT editor) AS n_baskets, greatest(10, (n_baskets + 49) // 50) AS needed
    FROM revision_categories
),
singles AS (
    SELECT category, count(DISTINCT editor) AS n
    FROM revision_categories GROUP BY category HAVING n >= (SELECT needed FROM total)
),
items AS (SELECT DISTINCT editor, category FROM revision_categories SEMI JOIN singles USING (category)),
holders AS (
    SELECT *, count(*) OVER (PARTITION BY if_first, if_second) AS n_holders
    FROM (
        SELECT editor, category AS if_first, NULL::VARCHAR AS if_second FROM items
        UNION ALL
        SELECT a.editor, a.category, b.category
        FROM items AS a JOIN items AS b ON a.editor = b.editor AND a.category < b.category
    )
    QUALIFY n_holders >= (SELECT needed FROM total)
)
SELECT if_first, if_second, category AS then_category, count(*) AS n_editors,
       count(*) / n_holders AS confidence,
       count(*) / n_holders / (singles.n / (SELECT n_baskets FROM total)) AS lift
FROM holders JOIN items USING (editor) JOIN singles USING (category)
WHERE category <> if_first AND category IS DISTINCT FROM if_second
GROUP BY if_first, if_second, category, n_holders, singles.n
HAVING count(*) >= (SELECT needed FROM total) AND 2 * count(*) >= n_holders
