"""Analytical reports: feed audits, market statistics and country statistics."""
