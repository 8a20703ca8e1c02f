SELECT count(DISTINCT editor) AS n_editors FROM edit_categories
