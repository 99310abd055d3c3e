"""Vault operators: pure DataFrame-to-DataFrame steps (loaders, current state, measures, checks)."""
