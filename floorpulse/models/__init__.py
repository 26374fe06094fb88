"""Models trained on historical readings and applied to new ones."""
