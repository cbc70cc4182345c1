SELECT capture_id, id, lang, retweeted_status.id AS retweeted_id,
       coalesce(favorite_count, 0) AS favorite_count, coalesce(retweet_count, 0) AS retweet_count,
       coalesce(coordinates.coordinates[2], 0) AS coordinates_latitude,
       coalesce(coordinates.coordinates[1], 0) AS coordinates_longitude,
       place.country_code AS place, author.id AS user_id, created AS created_at,
       coalesce([{'text': tag.text, 'startindex': tag.indices[1]} FOR tag IN entities.hashtags], []) AS hashtags,
       coalesce([{'screen_name': who.screen_name, 'startindex': who.indices[1]} FOR who IN entities.user_mentions], [])
           AS usermentions,
       coalesce(extended_tweet.full_text, full_text, text) AS text
FROM (SELECT *, try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y') AS created FROM raw_posts)
WHERE id IS NOT NULL AND created IS NOT NULL
  AND regexp_full_match(created_at, '[A-Za-z]{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d \+0000 \d{4}')
