"""Jobs that modify a warehouse: loads, builds, merges and table layout changes."""
