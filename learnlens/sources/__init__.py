"""sources of learnlens."""
