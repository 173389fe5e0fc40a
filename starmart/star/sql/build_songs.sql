SELECT song_id, title, artist_id, year, duration FROM staged_songs WHERE song_id IS NOT NULL GROUP BY ALL
