WITH latest AS (
    SELECT DISTINCT ON (song_id, early) song_id, title, artist_id, year, duration, early
    FROM (SELECT *, unnest([false, delivery_date < DATE '2025-01-01']) AS early FROM staged_songs)
    WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
    ORDER BY delivery_date DESC, year DESC NULLS LAST, duration DESC NULLS LAST, title DESC NULLS LAST, artist_id DESC
)
SELECT merged.* EXCLUDE (early),
       CASE WHEN stored.song_id IS NULL THEN 'inserted'
            WHEN (merged.title, merged.artist_id, merged.year, merged.duration) IS DISTINCT FROM
                 (stored.title, stored.artist_id, stored.year, stored.duration) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM latest AS merged LEFT JOIN latest AS stored ON merged.song_id = stored.song_id AND stored.early
WHERE NOT merged.early
