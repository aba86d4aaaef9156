"""Structured Streaming jobs.

Each job keeps its progress in a checkpoint under the shared folder and
writes every micro-batch into a partition named by the batch id, replacing
that partition on replay, so a restart after a failure never counts a row
twice.
"""
