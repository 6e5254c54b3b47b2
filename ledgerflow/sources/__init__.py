"""Where data comes from and goes to: declared raw schemas, readers, table store."""
