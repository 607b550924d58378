"""Jobs and reports, each exposed as a function that takes ``(spark, data_dir)`` and returns a ``DataFrame``.

``data_dir`` contains the input tables defined in ``skyframe.sources.tables``. Jobs that write an archive use a new
folder in the shared workspace and return the data read back from it. Most queries have a companion
``.sql`` file with the equivalent DuckDB SQL; the tests compare the two results.
"""
