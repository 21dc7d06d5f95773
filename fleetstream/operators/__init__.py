"""DataFrame operators: records, device join, tracks, decoding and reports."""
