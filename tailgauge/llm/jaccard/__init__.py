"""Exact Jaccard similarity self-join on word shingles, using set relations to prune comparisons."""
