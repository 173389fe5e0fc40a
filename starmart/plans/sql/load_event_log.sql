SELECT * FROM ${sources/loaded_events}
