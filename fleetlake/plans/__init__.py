"""Pipelines that build multiple tables in dependency order."""
