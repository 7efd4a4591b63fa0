"""Storage for results and tables on any file system that Spark can write to.

Nothing in this package overwrites or deletes a file.
"""
