-- Every pair of a play row and an identified catalogue row of its track.
SELECT play.ts AS start_time, play.user_id, play.level, track.song_id, track.artist_id, play.session_id, play.location,
       play.user_agent, play.delivery_date, track.delivery_date AS catalog_date
FROM (FROM staged_events WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL) AS play
JOIN (FROM staged_songs WHERE song_id IS NOT NULL AND artist_id IS NOT NULL) AS track
  ON play.artist = track.artist_name AND play.song = track.title
