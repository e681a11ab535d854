"""Input table readers and the attempts API client."""
