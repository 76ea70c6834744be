"""Operators that prepare documents, pages and conversations as training text."""
