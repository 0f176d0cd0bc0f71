"""Operators that prepare a text corpus for training language models."""

from stencilmart.session import pickle_module_by_value

pickle_module_by_value(__name__)
