"""Artist graphs with edges based on shared names, session co-occurrence and play order."""
