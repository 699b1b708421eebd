"""Reports on teams, matches and players."""
