"""plans of learnlens."""
