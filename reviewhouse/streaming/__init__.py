"""The review feed as Structured Streaming jobs, and the versioned tables they update."""
