SELECT 2015 AS year,
       count(*) FILTER (topic = 'politics') AS politics,
       count(*) FILTER (topic = 'arts') AS arts,
       count(*) FILTER (topic = 'music') AS music,
       count(*) FILTER (topic = 'places') AS places,
       count(*) FILTER (topic = 'nature') AS nature,
       count(*) FILTER (topic = 'sport') AS sport
FROM (SELECT DISTINCT record_id, topic FROM edits JOIN terms ON contains(category_line, needle))
