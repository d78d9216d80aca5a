"""Models trained on the listening history."""
