"""Storage I/O: input tables, output tables, databases and the message bus."""
