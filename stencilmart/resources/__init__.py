"""The scripts, templates and parameter files that ship with the package."""

from pathlib import Path


def resource_path(name: str) -> str:
    """Return the ``file:`` URI of a bundled resource, for use with the control file readers."""
    return f"file:{Path(__file__).resolve().with_name(name)}"
