"""Operators that prepare text for training language models. Nothing else in the library depends on them."""
