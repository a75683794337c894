"""Text corpus preparation for language model training. No other subpackage depends on this."""
