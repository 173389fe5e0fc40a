SELECT * FROM ${sources/loaded_songs}
