"""Data sources and storage: files, directories, tables, databases and the dataset catalog."""
