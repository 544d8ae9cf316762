"""Models trained on the published history."""
