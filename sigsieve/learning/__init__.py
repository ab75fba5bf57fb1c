"""Data-parallel training: executors aggregate statistics over their local events, and only models are transferred."""
