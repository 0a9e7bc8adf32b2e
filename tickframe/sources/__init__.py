"""Readers of the landed feeds and writers of the stored tables."""
