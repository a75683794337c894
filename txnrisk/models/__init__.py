"""Feature preprocessing and classifier training, selection, persistence and explanation."""
