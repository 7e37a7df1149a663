"""Prepare text corpora for training: filtering, deduplication, mixing, packing and sharding.

Nothing else in the library depends on this package.
"""
