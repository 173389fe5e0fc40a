WITH steps AS (
    SELECT artist, song, lead(artist) OVER visit AS next_artist, lead(song) OVER visit AS next_song
    FROM (SELECT DISTINCT user_id, session_id, ts, artist, song FROM ${star/distinct_plays})
    WHERE session_id IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
    WINDOW visit AS (PARTITION BY user_id, session_id ORDER BY ts, artist, song)
)
SELECT artist, song,
       (row_number() OVER (PARTITION BY artist, song ORDER BY transitions DESC, next_artist, next_song))::INTEGER
           AS place,
       next_artist, next_song, transitions,
       transitions / sum(transitions) OVER (PARTITION BY artist, song) AS probability
FROM (SELECT *, count(*) AS transitions FROM steps WHERE next_song IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5
