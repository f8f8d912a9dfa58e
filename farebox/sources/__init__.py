"""Readers and writers: declared schemas, file formats, GeoJSON and folder scans."""
