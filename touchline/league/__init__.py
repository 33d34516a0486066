"""League tables, team records and patterns of play. Results are derived from goals rather than the result code."""
