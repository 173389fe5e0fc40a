SELECT * EXCLUDE (moment) FROM ${star/distinct_requests}
