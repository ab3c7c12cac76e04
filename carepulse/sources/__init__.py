"""Table scans, CSV readers and writers, and the feed transport."""
