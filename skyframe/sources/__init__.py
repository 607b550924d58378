"""Storage and provider I/O: input tables, transports, decoders and archives."""
