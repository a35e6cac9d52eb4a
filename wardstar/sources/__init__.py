"""Source data readers, and access to the tables and directories that jobs write."""
