"""Reading, conforming, loading and publishing tables."""
