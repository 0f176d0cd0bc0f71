"""Parameterised queries and multi-statement SQL jobs with an audit log."""
