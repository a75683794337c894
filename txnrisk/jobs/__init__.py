"""Multi-step jobs that take DataFrames or paths and save their results."""
