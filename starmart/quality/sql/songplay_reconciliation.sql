SELECT delivery_date, outcome, count(*) AS event_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY delivery_date) AS share
FROM (
    SELECT delivery_date,
           CASE WHEN page IS DISTINCT FROM 'NextSong' THEN 'other_page'
                WHEN ts IS NULL THEN 'no_ts'
                WHEN user_id IS NULL THEN 'no_user'
                WHEN NOT EXISTS (FROM staged_songs WHERE artist_name = artist AND title = song) THEN 'no_match'
                WHEN NOT EXISTS (FROM staged_songs WHERE artist_name = artist AND title = song
                                                     AND song_id || artist_id IS NOT NULL) THEN 'no_catalog_id'
                ELSE 'loaded' END AS outcome
    FROM staged_events
)
GROUP BY delivery_date, outcome
