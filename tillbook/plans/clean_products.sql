-- Normalised product code and upper-cased descriptive attributes.
SELECT upper(rtrim(code)) AS code, upper(name) AS name, upper(category) AS category, upper(subcategory) AS subcategory,
       upper(collection) AS collection, upper(supplier_code) AS supplier_code, upper(brand) AS brand,
       upper(line) AS line, buyer_code, barcode, CAST(last_cost AS DECIMAL(18,2)) AS last_cost
FROM products
