"""Spark jobs that build and validate data archives for renewable-energy forecasting.

The package is layered, and each layer depends only on those listed above it:

- ``functions``: column expressions (timestamps, pixels, file names, CSV text).
- ``operators``: ``DataFrame -> DataFrame`` transformations.
- ``sources``: input tables, provider transports, file decoders and archives.
- ``plans`` and ``streaming``: restartable batch and streaming jobs that write archives and reports.
- ``queries``: entry points that run each job or report on a directory of input tables.
"""

__version__ = "0.1.0"
