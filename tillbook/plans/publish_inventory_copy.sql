-- An unchanged copy of the inventory classification snapshot.
SELECT * FROM inventory_counts
