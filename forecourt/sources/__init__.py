"""Reading and writing: schemas, CSV and Parquet tables, file drops, webhooks and scratch space."""
