WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
m AS (SELECT *, CAST(quantity * unit_price AS DECIMAL(20,2)) AS net, CAST(round(CAST(quantity * unit_price AS DECIMAL(16,2)) * CAST(tax_rate AS DECIMAL(12,3)), 0) / 100 AS DECIMAL(20,2)) AS tax FROM l)
SELECT invoice_id, order_line_id, stock_item_id, description, package_type_id, quantity, unit_price, tax_rate,
       net AS net_amount, tax AS tax_amount, net + tax AS gross_amount
FROM invoices JOIN m USING (order_id)
