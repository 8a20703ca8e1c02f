SELECT day, editor FROM edits
