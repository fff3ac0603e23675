"""Structured Streaming versions of the operators, with state that survives restarts."""
