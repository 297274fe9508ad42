"""DataFrame -> DataFrame operators over trip tables, for batch and streams."""
