"""Operators that prepare crawled text for training language models."""
