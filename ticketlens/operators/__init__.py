"""DataFrame -> DataFrame analytics over listings, games, responses and articles."""
