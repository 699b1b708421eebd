"""Generic DataFrame and table operators with no football-specific logic."""
