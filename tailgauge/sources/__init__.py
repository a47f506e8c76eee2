"""Data sources: input tables, landing folders, JSON parsing, the instrument list and download plans."""
