"""Exact similarity search and joins: top-k inner product for vectors and n-gram Jaccard similarity for texts."""
