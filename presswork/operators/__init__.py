"""``DataFrame -> DataFrame`` operators, independent of where the tables are stored."""
