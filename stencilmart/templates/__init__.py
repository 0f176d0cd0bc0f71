"""Render, split and validate large collections of script and mail templates."""
