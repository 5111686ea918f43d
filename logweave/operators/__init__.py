"""DataFrame -> DataFrame operators over log lines and log records."""
