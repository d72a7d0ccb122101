"""Column expressions for text, wildcard patterns and scores."""
