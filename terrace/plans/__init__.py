"""Batch jobs. Each reads warehouse tables, publishes to other tables and reports what it wrote."""
