"""Data I/O: explicit schemas, file formats, stored tables and the shared scratch folder."""
