"""Column expressions for text and JSON parsing, action types, length buckets and arithmetic."""
