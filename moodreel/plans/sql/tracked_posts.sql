-- The valid posts with a tracked hashtag, in any language.
SELECT *
FROM {{flatten_posts}}
WHERE list_has_any([lower(tag.text) FOR tag IN hashtags], ['got', 'gameofthrones'])
