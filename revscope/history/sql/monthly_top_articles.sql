WITH ranked AS (
    SELECT month, row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, title) AS rank,
           title, count(*) AS n_edits
    FROM timed GROUP BY month, title
)
SELECT this.*, before.rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS before ON before.title = this.title AND before.month = this.month - INTERVAL 1 MONTH
WHERE this.rank <= 20
