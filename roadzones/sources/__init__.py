"""Readers and writers for input tables, OSM PBF extracts, stored layers and GeoJSON."""
