"""Input readers. A path can be a file, a folder or a glob pattern on any file system accessible to Spark."""
