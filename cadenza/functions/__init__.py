"""Column expressions: normalizers, artist-list parsing, text analysis, keys."""
