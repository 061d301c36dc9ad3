"""Refresh plans: which marts and models to rebuild, in dependency order."""
