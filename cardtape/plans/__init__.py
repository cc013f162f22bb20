"""The batch jobs. Each takes a session and a data folder and returns its result.

A job that stores something also takes `out_dir`; without one it makes a trial run in scratch
space. Jobs that depend on the time take `as_of`.
"""
