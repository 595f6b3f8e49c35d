"""Reading and writing ranch tables."""
