"""DataFrame -> DataFrame operators. Key columns are parameters; readers and writers live elsewhere."""
