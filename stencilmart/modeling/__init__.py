"""Evaluation and refitting of the purchase model and the related-category lists."""
