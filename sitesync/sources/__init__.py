"""Data sources and sinks: folders, brokers, databases and the table store."""
