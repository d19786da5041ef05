"""Lightweight models of machine behaviour.

Each model is fitted from Spark aggregates over all readings, and is applied as a column
expression.
"""
