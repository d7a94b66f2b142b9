"""operators of learnlens."""
