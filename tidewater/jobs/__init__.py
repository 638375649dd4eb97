"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads the tables it needs from the folder (see
:class:`tidewater.sources.layout.DataLayout`), runs the operators and returns
the result as a DataFrame.  Jobs that write use a fresh folder under the
session's shared checkpoint folder.
"""
