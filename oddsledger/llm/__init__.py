"""Operators that prepare text for training language models. No other subpackage depends on them."""
