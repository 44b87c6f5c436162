"""Table store, pipelines and ready-to-run jobs."""
