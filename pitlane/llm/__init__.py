"""Operators that prepare text for training language models.

Each module holds one operator as functions from DataFrame to DataFrame, and the
query that applies it to a folder of stored tables.  Python code that runs on
executors travels with its tasks, so the package need not be installed there.
"""

from pitlane.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)
