-- All columns but the generated key.
SELECT * EXCLUDE (moment) FROM ${star/songplay_rows}
