"""Structured Streaming versions of the batch jobs: releases, log levels, container usage, changes.

Each stream writes every micro-batch under its batch id (a replayed batch overwrites its own
output with the same rows) and keeps its progress in a checkpoint folder, so a restart after a
stop neither loses nor repeats input.
"""
