"""Whole jobs over a folder of input tables.

Each job function takes ``(spark, tables_dir, ...)`` and returns a DataFrame.
Jobs that persist something (staged tables, marts, quarantine, messages,
exports) write it into a :class:`~shoplens.lake.Lake` and return what they
wrote, read back from storage.
"""
