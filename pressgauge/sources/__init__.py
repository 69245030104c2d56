"""Data readers and writers. Paths are passed as arguments and may use any file system that Spark can access."""
