"""Column functions: time parsing and grains, geohash and web-map cells, hashing, safe text."""
