"""Satellite imagery queries: the catalogue, archives, image operations and geolocation."""
