"""Structured Streaming jobs: incremental bronze, fact and landing-audit maintenance.

Every stream keeps its progress and its state (fact keys already loaded, landing paths already
seen) in a checkpoint folder and writes through the file sink, whose commit log makes a replayed
micro-batch a no-op, so a stop and restart neither loses nor repeats input.
"""
