"""The audience-scoring job, its variants and related reports."""
