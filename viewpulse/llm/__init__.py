"""Preparing text, vectors and web captures for training language models."""
