"""Catalog tables and output folders, written so that an interrupted job never leaves a partial write."""
