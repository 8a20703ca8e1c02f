WITH stored AS (
    SELECT DISTINCT ON (revision_id) *,
           [[name FOR name IN coalesce(names, []) IF name <> ''] FOR names IN [
               categories, images, main_links, talk_links, user_links, user_talk_links, other_links, external_links,
               templates]] AS lists,
           ['CATEGORY', 'IMAGE', 'MAIN', 'TALK', 'USER', 'USER_TALK', 'OTHER', 'EXTERNAL', 'TEMPLATE'] AS tags
    FROM revisions
)
SELECT revision_id, year(edited_at)::INTEGER AS year,
       CASE WHEN title <> '' AND editor <> ''
                 AND NOT regexp_matches(array_to_string([title, editor, editor_id] || flatten(lists), ''), '[ \r\n]')
                 AND NOT regexp_matches(coalesce(comment_text, ''), '[\r\n]')
       THEN concat_ws(chr(10),
           concat_ws(' ', 'REVISION', coalesce(article_id::VARCHAR, '?'), revision_id, title,
                     coalesce(strftime(edited_at, '%Y-%m-%dT%H:%M:%SZ'), '?'), editor, nullif(editor_id, '')),
           array_to_string([array_to_string([tags[n]] || lists[n], ' ') FOR n IN range(1, 10)], chr(10)),
           concat_ws(' ', 'COMMENT', nullif(comment_text, '')),
           concat_ws(' ', 'MINOR', is_minor::INTEGER),
           concat_ws(' ', 'TEXTDATA', text_size)) END AS record_text
FROM stored
