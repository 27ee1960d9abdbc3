"""Table modifications: upserts, primary key inserts, SCD Type 2 history and deletes."""
