"""The star schema: four dimensions, two fact tables and the league table."""
