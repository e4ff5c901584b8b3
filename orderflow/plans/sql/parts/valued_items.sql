-- Stored items with their line total to the cent.
SELECT *, TRY_CAST(line_total::VARCHAR AS DECIMAL(18, 2)) AS amount FROM stored_order_items
