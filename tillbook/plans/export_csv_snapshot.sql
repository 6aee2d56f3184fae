-- The store register, unchanged by the export and read back.
SELECT * FROM store_register
