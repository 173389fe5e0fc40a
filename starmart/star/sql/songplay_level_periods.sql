SELECT fact.* EXCLUDE (moment), version, period.level AS period_level, valid_from, valid_to
FROM ${star/songplay_rows} AS fact
ASOF LEFT JOIN ${plans/user_level_history} AS period ON fact.user_id = period.user_id AND start_time >= valid_from
