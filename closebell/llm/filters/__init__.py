"""Corpus filters for boilerplate lines, model-based quality, secrets in text and page URLs."""
