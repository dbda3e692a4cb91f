"""Whole runs: a poll run, replays of saved deltas, folds of many runs."""
