"""Change feed processing and version history for new, edited and withdrawn listings."""
