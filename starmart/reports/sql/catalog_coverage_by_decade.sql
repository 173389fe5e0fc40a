SELECT decade, count(DISTINCT song_id) AS songs, count(DISTINCT song_id) FILTER (user_id IS NOT NULL) AS played_songs,
       count(user_id) AS plays, played_songs / songs AS coverage
FROM (SELECT song_id, max(year) FILTER (year > 0) // 10 * 10 AS decade
      FROM staged_songs WHERE song_id IS NOT NULL GROUP BY 1)
LEFT JOIN ${star/songplay_rows} USING (song_id)
GROUP BY decade
