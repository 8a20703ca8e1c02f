SELECT title, categories FROM edits
