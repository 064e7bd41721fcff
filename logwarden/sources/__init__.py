"""Sources and sinks: the message topic (or a folder with the same envelope), source tables and
the lake."""
