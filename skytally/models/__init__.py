"""Models trained on the observation history."""
