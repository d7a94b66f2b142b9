"""streaming of learnlens."""
