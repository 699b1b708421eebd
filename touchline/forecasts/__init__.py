"""Models trained on historical seasons and player records."""
