SELECT DISTINCT editor, category FROM edit_categories
