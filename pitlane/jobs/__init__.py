"""Runnable jobs: each takes a session and the folder holding the stored tables.

A job reads the tables it needs, runs its plan, performs the writes its purpose
calls for (below the session's shared folder, see :mod:`pitlane.session`) and
returns a DataFrame describing the result.
"""
