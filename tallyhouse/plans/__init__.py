"""Multi-step pipelines: each domain's batch run, and the tables and views shared across domains."""
