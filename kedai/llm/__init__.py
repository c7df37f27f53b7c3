"""Preparing text, vectors and conversations for language-model training."""
