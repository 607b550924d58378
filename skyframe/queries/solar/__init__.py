"""Solar meter queries: archives, API requests and responses, data quality and models."""
