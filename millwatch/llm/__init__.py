"""Operators that turn a table of documents into training data for language models.

Nothing else in the library depends on this package. It requires the `llm` extra defined in
`pyproject.toml`.
"""
