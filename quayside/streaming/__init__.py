"""Streaming jobs. Each returns its running query, which resumes from its checkpoint."""
