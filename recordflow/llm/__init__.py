"""Operators that prepare text, pages, conversations and vectors as training data."""

from recordflow.session import ship_by_value

ship_by_value()
