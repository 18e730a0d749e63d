"""Structured Streaming versions of the jobs. Each query resumes from its checkpoint directory."""
