-- DuckDB measures distance in bytes, so each code point of a pair is first mapped to one ASCII character.
WITH pairs AS (
    SELECT artist, song, title, song_id, plays, list_distinct(string_split(song || title, '')) AS alphabet
    FROM ${matching/unmatched_tracks} JOIN staged_songs ON artist = artist_name
    WHERE song_id IS NOT NULL AND abs(length(song) - length(title)) <= 2
), measured AS (
    SELECT *, levenshtein(
        array_to_string([chr(list_position(alphabet, song[i + 1])) FOR i IN range(length(song))], ''),
        array_to_string([chr(list_position(alphabet, title[i + 1])) FOR i IN range(length(title))], '')
    )::INTEGER AS distance
    FROM pairs
)
SELECT DISTINCT ON (artist, song) artist, song, title, song_id, distance, plays
FROM measured
WHERE distance <= 2
ORDER BY distance, title, song_id
