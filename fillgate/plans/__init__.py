"""Batch jobs for market prices and country statistics, composed from the operators."""
