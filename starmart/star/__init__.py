"""Pure transformations that build the star schema's fact and dimension tables from staging data."""
