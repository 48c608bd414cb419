"""Multi-step batch jobs, each an entry point for a scheduler."""
