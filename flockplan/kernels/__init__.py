"""Vectorised NumPy kernels that run inside Spark tasks, on one block of similar problems at a time.

The first axis of every array indexes the problems in the block.
"""
