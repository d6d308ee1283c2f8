"""Column expressions for parsing raw cells, titles, genre lists, CSV lines and timestamps."""
