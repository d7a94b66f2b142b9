"""functions of learnlens."""
