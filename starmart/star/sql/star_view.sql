WITH people AS (
    SELECT DISTINCT ON (user_id) user_id, first_name, last_name, level AS current_level
    FROM staged_events
    ORDER BY ts DESC NULLS LAST, level DESC NULLS LAST, last_name DESC NULLS LAST, first_name DESC NULLS LAST
), titles AS (
    SELECT DISTINCT ON (song_id) song_id, title, duration
    FROM staged_songs
    ORDER BY delivery_date DESC, year DESC NULLS LAST, duration DESC NULLS LAST, title DESC NULLS LAST
), names AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_name
    FROM staged_songs
    ORDER BY delivery_date DESC, artist_name DESC NULLS LAST
)
SELECT fact.* EXCLUDE (moment), first_name, last_name, current_level, title, duration, artist_name,
       hour(moment)::INTEGER AS hour, week(moment)::INTEGER AS week, dayofweek(moment)::VARCHAR AS weekday
FROM ${star/songplay_rows} AS fact
JOIN people USING (user_id)
JOIN titles USING (song_id)
JOIN names USING (artist_id)
