"""Weather forecast queries: run archives, monthly archives and cube validation."""
