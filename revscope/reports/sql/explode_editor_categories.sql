SELECT editor, category FROM edit_categories
