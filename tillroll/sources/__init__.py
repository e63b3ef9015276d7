"""Table schemas, readers and writers for the retail star schema."""
