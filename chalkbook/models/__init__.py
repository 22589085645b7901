"""Core models: staged sets and readings, sessions, personal records, progress and the weight trend."""
