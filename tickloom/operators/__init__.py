"""Relational building blocks: bars, profiles, splits and histograms."""
