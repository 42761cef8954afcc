"""Batch jobs.

Each job is a function that takes a session and the input table directory. It accepts the fields of
``reelwright.jobs.run.Settings`` as keyword arguments, writes its outputs to the store, and returns its main result.
"""
