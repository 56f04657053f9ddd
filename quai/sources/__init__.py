"""Reading and writing the landing tables and the external systems."""
