"""Pipeline stages. Each reads the tables that the previous stage wrote to the store."""
