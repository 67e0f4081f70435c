"""DataFrame transformations that turn captured pages into a lunch order."""
