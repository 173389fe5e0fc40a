WITH windows AS (
    SELECT time_bucket(INTERVAL 6 HOURS, moment) - to_hours(back) AS window_start, artist, count(*) AS plays
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM ${star/distinct_plays} WHERE artist IS NOT NULL)
    GROUP BY ALL
), gains AS (
    SELECT windows.*, windows.plays - coalesce(earlier.plays, 0) AS gain
    FROM windows LEFT JOIN windows AS earlier
      ON earlier.artist = windows.artist AND earlier.window_start = windows.window_start - INTERVAL 24 HOURS
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY gain DESC, artist))::INTEGER AS place,
       artist, plays, gain
FROM gains
QUALIFY place <= 10
