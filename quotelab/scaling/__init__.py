"""Shared utilities that keep jobs balanced and restartable on large, skewed tables."""
