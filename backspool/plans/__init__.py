"""End-to-end replay and load pipelines that compose operators and persist their state to tables."""
