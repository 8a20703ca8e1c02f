"""Analyses of the stored revision history. See ``operators.revisions`` for terminology."""
