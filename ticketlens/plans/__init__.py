"""Runnable jobs: each reads the input tables of a data folder and returns a DataFrame.

Jobs that must persist a result write it to a ``TableStore``; by default a fresh
run folder under the session's shared checkpoint folder.
"""
