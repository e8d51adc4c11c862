"""Reading, writing, landing and re-laying out tables."""
