"""Experiment definitions: execution options, variants, sizes and timed steps."""
