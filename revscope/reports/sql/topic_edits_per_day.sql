SELECT day, count(*) AS n_edits FROM edits WHERE contains(category_line, 'politic') GROUP BY day
