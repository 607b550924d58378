"""Download queries: manifests, fetching and landed files."""
