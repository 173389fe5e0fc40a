SELECT DISTINCT artist, song, song_id, plays
FROM ${matching/unmatched_tracks}
JOIN staged_songs
  ON [regexp_replace(trim(lower(nfc_normalize(x)), ' '), ' +', ' ', 'g') FOR x IN [artist, song]]
   = [regexp_replace(trim(lower(nfc_normalize(x)), ' '), ' +', ' ', 'g') FOR x IN [artist_name, title]]
WHERE song_id IS NOT NULL
