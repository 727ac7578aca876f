"""Operators that prepare text collections for training language models.

Each operator has its own module and works on any table with the named
columns; ``queries`` applies them to the tables of one folder."""
