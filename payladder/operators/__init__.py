"""Business logic as DataFrame transformations that process all consultants and periods at once."""
