-- The usable topic terms.
SELECT DISTINCT topic, needle FROM topic_terms WHERE topic IS NOT NULL AND needle <> ''
