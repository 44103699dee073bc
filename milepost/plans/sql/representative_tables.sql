-- The table behind each source's greatest data_table text.
SELECT * FROM representatives
