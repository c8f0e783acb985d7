"""Streaming versions of the batch jobs. Each processes incoming files exactly once, even across restarts."""
